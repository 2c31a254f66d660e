"""Fixed vocabularies of the account feed: words, columns and indicator lists."""

# Status words (compared after Unicode trim and lower-casing).
STATUS_ENABLED_WORDS = ("enabled", "active", "enable", "ok")
STATUS_DISABLED_WORDS = ("disabled", "inactive", "deactivated", "suspended", "deleted", "disable")
# Status words that make an account not enabled.  "disable" maps to status
# disabled but still leaves the account enabled, as the feed's consumers expect.
NOT_ENABLED_WORDS = ("disabled", "inactive", "deactivated", "suspended", "deleted")

# Status words of persons who have left.
LEAVER_WORDS = ("inactive", "terminated")

# Mapped status and account-type values.
STATUS_ENABLED = "enabled"
STATUS_DISABLED = "disabled"
STATUS_OTHER = "other"
TYPE_USER = "user"
TYPE_SERVICE_PRINCIPAL = "service principal"
TYPE_GUEST = "guest"
TYPE_GROUP = "group"
TYPE_ROOT = "root"

# Account-type rules, first match wins: substrings -> type.
ACCOUNT_TYPE_RULES = (
    (("service", "principal", "app"), TYPE_SERVICE_PRINCIPAL),
    (("guest",), TYPE_GUEST),
    (("group",), TYPE_GROUP),
    (("root",), TYPE_ROOT),
)

# Falsey words of boolean-ish cells (after trim and lower-casing).
FALSEY_WORDS = ("", "false", "0", "no", "n")

# The 16 account risk indicators, in list order:
# (grid column, risk ref, risk name, category).
RISK_INDICATORS = (
    ("Accounts with MFA Not Enabled", "mfa-not-enabled", "MFA Not Enabled", "Password & Security"),
    ("Accounts with Password 90+ Days", "password-age-90", "Password Age 90+ Days", "Password & Security"),
    ("Accounts with Password 180+ Days", "password-age-180", "Password Age 180+ Days", "Password & Security"),
    ("Accounts with Password 365+ Days", "password-age-365", "Password Age 365+ Days", "Password & Security"),
    ("Accounts with Password Never Set", "password-never-set", "Password Never Set", "Password & Security"),
    ("Account Password Not Changed Since Public Breach", "password-not-changed-since-breach",
     "Password Not Changed Since Public Breach", "Password & Security"),
    ("Accounts not used in 90+ Days", "stale-90", "Not Used in 90+ Days", "Account Activity"),
    ("Accounts not used in 180+ Days", "stale-180", "Not Used in 180+ Days", "Account Activity"),
    ("Accounts not used in 365+ Days", "stale-365", "Not Used in 365+ Days", "Account Activity"),
    ("Accounts with 10+ Failed Login Attempts in 1 Hour", "failed-logins",
     "10+ Failed Login Attempts in 1 Hour", "Account Activity"),
    ("Shared Accounts", "shared-account", "Shared Account", "Account Statistics"),
    ("Account Group Deviation", "group-deviation", "Account Group Deviation", "Group Membership"),
    ("Accounts with No Owner", "no-owner", "No Owner", "Owner Mapping"),
    ("Inactive Owners With Enabled Accounts", "inactive-owner-enabled",
     "Inactive Owner With Enabled Account", "Owner Mapping"),
    ("Privileged Accounts Not Vaulted", "privileged-not-vaulted", "Privileged Account Not Vaulted", "Privilege"),
    ("Breached Account(s)", "breached-account", "Breached Account", "Breach Data"),
)
RISK_COLUMNS = tuple(column for column, _, _, _ in RISK_INDICATORS)
NO_OWNER_COLUMN = "Accounts with No Owner"
BREACH_COLUMN = "Breached Account(s)"

# Privilege flags: (cells tried in order, classification ref, classification name).
PRIVILEGE_FLAGS = (
    (("Is Privileged",), "privileged", "Privileged"),
    (("Is Global Admin", "Global Admin"), "global-admin", "Global Admin"),
    (("Is Main Account",), "main-account", "Main Account"),
)
CLASSIFICATION_COLUMNS = ("Classifications",) + tuple(
    key for keys, _, _ in PRIVILEGE_FLAGS for key in keys)

# Top-level account-grid keys consumed by typed columns, datasource, classification
# and risk mapping; every other key is kept as an attribute.
ACCOUNT_TYPED_COLUMNS = (
    "Id", "Email", "Account Name", "Display Name", "Account Type", "UPN", "Status",
    "Created", "Last Logon", "Disabled Time",
)
DATASOURCE_COLUMNS = ("Data Source Id", "Data Source Name", "Data Source Platform")
ACCOUNT_ATTRIBUTE_SKIP = ACCOUNT_TYPED_COLUMNS + DATASOURCE_COLUMNS + CLASSIFICATION_COLUMNS + RISK_COLUMNS

# Group-grid keys consumed by the typed group; "Group Display Name" and
# "Data Source Id" stay attributes.
GROUP_ATTRIBUTE_SKIP = ("Group Id", "Id", "Group Name", "Description", "Data Source Name", "Data Source Platform")

# Owner-grid keys consumed by the typed person.
PERSON_ATTRIBUTE_SKIP = ("Identity Id", "Id", "Identity Name", "Identity Email", "Email", "Alt Email",
                         "Phone", "Mobile Phone")

# Reference cells, first non-empty wins.
ACCOUNT_REF_KEYS = ("Id", "Email")
GROUP_REF_KEYS = ("Group Id", "Id", "Group Name")
PERSON_REF_KEYS = ("Identity Id", "Id", "Identity Email", "Email")
ROLE_REF_KEYS = ("Id",)

# Datastore record type prefixes (case-sensitive) read by each pipeline.
ACCOUNT_RECORD_PREFIX = "principal.account"
GROUP_RECORD_PREFIX = "group"
PERSON_RECORD_PREFIX = "identity"
MEMBERSHIP_EDGE_PREFIX = "edge.membership"
ROLE_EDGE_PREFIX = "edge.role"

# Rows per grid page; a shorter page ends a sequential read.
PAGE_SIZE = 1000

# Grid feeds: feed name -> landed table.
GRID_FEEDS = (
    ("account", "account_grid"),
    ("group", "group_grid"),
    ("owner", "owner_grid"),
    ("role", "role_grid"),
    ("membership", "membership_grid"),
    ("owner_account", "owner_account_grid"),
)
