"""Cell functions and number text against plain-Python statements of the rules."""

import math
import struct
from pyspark.sql import functions as F
from idweave.functions import cells

STATUS_WORDS = ["", "Enabled", "active", " ENABLED ", "enable", "ok", "Disabled", "deactivated", "inactive",
                "Suspended", "deleted", "disable", "Locked", "Expired", " disabled　", "İ"]
TYPE_WORDS = ["", "User", "Service Account", "App Registration", "Guest", "GUEST", "Group Managed", "root",
              "Shared Mailbox", "principal", " guest ", "rooted app"]


def test_disable_is_disabled_but_enabled(spark):
    r = spark.createDataFrame([("disable",)], "w string").select(
        cells.account_status(F.col("w")).alias("s"), cells.account_enabled(F.col("w")).alias("e")).first()
    assert (r.s, r.e) == ("disabled", True)


EPOCHS = ["", "0", "-5", "1700000000000", "+1700000000000", " 1700000000000", "17e11", "1.5", "abc",
          "9223372036854775", "9223372036854776", "99999999999999999999", "2024-01-01T00:00:00Z"]


TAGS = ["Payroll; Night Shift, Lab 7", " ; ,", "Ünïcode Tag;Tier 0; Break Glass", "a,,b", "ADMIN;admin", "--x--",
        " spaced　", "!!!"]


WEIGHTS = ["5", " 2.5 ", "abc", "1d", "1f", "1e400", "-3", ".5", "5.", "1e3", "inf", "NaN", "0x10", ""]


def test_cell_reads_only_strings(spark):
    # Made-up elements with non-string cells.
    rows = ['{"Id": 5, "Email": "a@b"}', '{"Id": true}', '{"Id": null, "Email": ""}', '{"Id": ["x"]}',
            '{"Id": "x", "Id": "y"}']
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    df = spark.createDataFrame([(r,) for r in rows], "j string").select(F.try_parse_json("j").alias("v"))
    got = [r.ref for r in df.select(cells.first_cell(F.col("v"), ("Id", "Email")).alias("ref")).collect()]
    assert got == ["a@b", "", "", "", "y"]


FIXED = [0.0, 1.0, 100.0, 2928.0, 123456.0, 1e6, 1234567.0, 1e-4, 1e-5, 0.0009, 0.3, 0.1 + 0.2, 1e23, 1e100,
         1.7e308, 2.5, -0.5, 1234567890123456789.0, 1.739528526451e12, 5e-300, 123.456, -1e-7]
