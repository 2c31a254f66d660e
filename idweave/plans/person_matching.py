"""Persons of the owner feed who are one human listed under several identities.

Pairs are compared on name, email, phone and department, and each agreement adds
evidence by how much more often it occurs among the same human than among two
random persons.  The second rate is counted over all persons; the first is
learned by expectation maximisation from the pairs themselves, without labels.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idweave.functions import cells, vocab
from idweave.plans.ownership import name_forms, plain_name
from idweave.session import checkpoint_root
from idweave.sources import grid
from idweave.sources.tables import Feeds

EMAIL_KEYS = ("Identity Email", "Email", "Alt Email")
PHONE_KEYS = ("Phone", "Mobile Phone")
FIELDS = ("name", "email", "phone", "department")
# Outcomes of a comparison: 0 nothing to compare, 1 different, 2 equal (or one in common), 3 one typing error apart (names).
OUTCOMES = 4
SAME_AT_FIRST = {2: 0.9, 3: 0.1}  # where learning starts: how often one human's entries agree


def persons(feeds: Feeds) -> DataFrame:
    """Each person's last entry with plain name, department and lists of emails and phones."""
    rows = grid.latest(grid.keyed_elements(feeds.owner_grid, vocab.PERSON_REF_KEYS,
                                           ("Identity Name", "Department", *EMAIL_KEYS, *PHONE_KEYS), ref="person_ref", dedup=False), "person_ref")

    def filled(keys: tuple[str, ...]) -> Column:
        return F.array_distinct(F.filter(F.array(*[cells.norm_word(F.col(k)) for k in keys]), lambda x: x != ""))

    return rows.select("person_ref", plain_name(F.col("Identity Name")).alias("name"), filled(EMAIL_KEYS).alias("email"),
                       filled(PHONE_KEYS).alias("phone"), cells.norm_word(F.col("Department")).alias("department"))


def candidate_pairs(people: DataFrame) -> DataFrame:
    """Pairs that share an email or phone and a word of the name, or name and department.

    One typing error leaves all but one word as they were; names of one word meet
    on their forms instead.  A mailbox or number that many use makes no pairs by
    itself.
    """
    words = F.split("name", " ")
    parts = F.when(F.size(words) > 1, F.transform(words, lambda w: F.xxhash64(w))).otherwise(name_forms(F.col("name")))
    contact = F.explode(F.concat("email", "phone")).alias("contact")
    by_contact = people.select("person_ref", parts.alias("parts"), contact).select("person_ref", F.explode("parts").alias("part"), "contact")
    keys = by_contact.select("person_ref", F.struct("contact", F.col("part").cast("string").alias("part")).alias("key")).unionByName(
        people.where((F.col("name") != "") & (F.col("department") != "")).select("person_ref", F.struct(
            F.col("name").alias("contact"), F.concat(F.lit("in "), "department").alias("part")).alias("key")))
    return (keys.withColumnRenamed("person_ref", "person_a").join(keys.withColumnRenamed("person_ref", "person_b"), "key")
            .where("person_a < person_b").select("person_a", "person_b").distinct())


def outcome(one: Column, other: Column, agree: Column, empty: Column) -> Column:
    return F.when(empty, 0).when(agree, 2).otherwise(1)


def compared(pairs: DataFrame, people: DataFrame) -> DataFrame:
    """Each pair with the outcome of every comparison."""
    a = people.select(F.col("person_ref").alias("person_a"), *[F.col(f).alias(f"a_{f}") for f in FIELDS])
    b = people.select(F.col("person_ref").alias("person_b"), *[F.col(f).alias(f"b_{f}") for f in FIELDS])

    def text(field: str) -> Column:
        one, other = F.col(f"a_{field}"), F.col(f"b_{field}")
        return F.when((one == "") | (other == ""), 0).when(one == other, 2)

    def lists(field: str) -> Column:
        one, other = F.col(f"a_{field}"), F.col(f"b_{field}")
        return F.when((F.size(one) == 0) | (F.size(other) == 0), 0).when(F.arrays_overlap(one, other), 2).otherwise(1)

    close = F.levenshtein("a_name", "b_name", 2).between(1, 2)  # two: neighbouring letters swapped
    return pairs.join(a, "person_a").join(b, "person_b").select(
        "person_a", "person_b", text("name").when(close, 3).otherwise(1).alias("name"), lists("email").alias("email"),
        lists("phone").alias("phone"), text("department").otherwise(1).alias("department"))


def chance_rates(people: DataFrame) -> np.ndarray:
    """How often two random persons agree, by field and outcome; values are counted, never paired up."""
    rates = np.zeros((len(FIELDS), OUTCOMES))
    for k, field in enumerate(FIELDS):
        values = people.select(F.explode(field) if field in ("email", "phone") else F.col(field)).toDF("value").where("value <> ''")
        counts = values.groupBy("value").count()
        row = counts.agg(F.sum("count").alias("n"), F.sum(F.col("count") * (F.col("count") - 1)).alias("equal")).first()
        n = max(row["n"] or 0, 2)
        rates[k, 2] = ((row["equal"] or 0) + 1) / (n * (n - 1))
        if field == "name":
            forms = counts.withColumn("form", F.explode(name_forms(F.col("value"))))
            met = (forms.join(forms.toDF("other", "other_count", "form"), "form").where("value < other")
                   .select("value", "other", (F.col("count") * F.col("other_count")).alias("both")).distinct())
            rates[k, 3] = (2 * (met.agg(F.sum("both")).first()[0] or 0) + 1) / (n * (n - 1))
        rates[k, 1] = 1 - rates[k, 2] - rates[k, 3]
    rates[:, 0] = 1
    return np.clip(rates, 1e-12, 1)


def learned_rates(patterns: np.ndarray, counts: np.ndarray, chance: np.ndarray, persons_total: int, rounds: int = 50) -> np.ndarray:
    """Probability that pairs with each pattern of outcomes are one human."""
    same = np.ones((len(FIELDS), OUTCOMES))
    for value, rate in SAME_AT_FIRST.items():
        same[:, value] = rate
    same[:, 1] = 0.1
    fields = np.arange(len(FIELDS))
    # Random pairs outnumber the compared ones; a match is as rare as one per person among all pairs at first.
    all_pairs = max(persons_total * (persons_total - 1) / 2, 1)
    prior = min(0.5, 0.05 * persons_total / all_pairs)
    probability = np.zeros(len(patterns))
    for _ in range(rounds):
        odds = prior / (1 - prior) * np.prod(same[fields, patterns] / chance[fields, patterns], axis=1)
        probability = odds / (1 + odds)
        weight = probability * counts
        prior = float(np.clip(weight.sum() / all_pairs, 1e-12, 0.5))
        for k in fields:
            seen = np.bincount(patterns[:, k], weight, OUTCOMES)[1:]
            same[k, 1:] = (seen + [0.1, 1, 0.1]) / (seen.sum() + 1.2)  # a few made-up agreements keep rates off zero
    return probability


def person_matches(feeds: Feeds) -> DataFrame:
    """Pairs judged to be one human, with the probability (0.5 to 1).

    Equal names with a common email always are; pairs without a common email,
    phone or word of the name never.
    """
    checkpoint_root(feeds.spark)
    people = persons(feeds).checkpoint()
    pairs = compared(candidate_pairs(people), people).checkpoint()
    counted = pairs.groupBy(*FIELDS).count().collect()  # at most 4 outcomes a field, so 256 rows
    if not counted:
        return feeds.spark.createDataFrame([], "person_a string, person_b string, probability double")
    patterns = np.array([[row[f] for f in FIELDS] for row in counted])
    probability = learned_rates(patterns, np.array([row["count"] for row in counted]), chance_rates(people), people.count())
    sure = (patterns[:, 0] == 2) & (patterns[:, 1] == 2)
    probability = np.where(sure, np.maximum(probability, 0.5), probability)
    judged = feeds.spark.createDataFrame([(*map(int, p), float(q)) for p, q in zip(patterns, probability, strict=True)],
                                         ", ".join(f"{f} int" for f in FIELDS) + ", probability double")
    return pairs.join(F.broadcast(judged), list(FIELDS)).where("probability >= 0.5").select("person_a", "person_b", "probability")
