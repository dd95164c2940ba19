"""Labelled findings for bootstrapping a secret scanner until a team has triaged its own.

Real credentials cannot be distributed, so these findings are synthetic: values formatted like credentials or
common false positives, placed in typical contexts. Every value is derived from a hash, and none was ever issued.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    concat_ws,
    elt,
    left,
    lit,
    lower,
    pmod,
    regexp_replace,
    repeat,
    reverse,
    sha2,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
)

# The context before a value is either a key name and an assignment separator, or free text.
_SECRET_NAMES = """api_key apiKey API_KEY access_token auth_token token TOKEN Token client_secret secret SECRET_KEY
    password PASSWORD passwd db.password credentials key Bearer X-Api-Key""".split()
_HARMLESS_NAMES = """commit Commit revision checksum sha256 SHA1 md5 digest hash ETag integrity id request_id userId
    uuid order invoice tracking serial version build fingerprint public_key key_id token_hash""".split()
_PLAIN_NAMES = "name title path class value label file module url type".split()
_ASSIGNMENT_SEPARATORS = ["=", " = ", '="', ' = "', " = '", ": ", '": "', " ", " is "]
_CONTEXT_PREFIXES = [
    "",
    "\n",
    "as shown in ",
    "see ",
    "then we ran ",
    "# settings\n",
    "export ",
    "und dann ",
    "{ ",
]
_CONTEXT_SUFFIXES = [
    "",
    "\n",
    '"',
    '",\n',
    "';",
    " and more",
    ". The next",
    " # keep this key",
    " (see the commit)",
]
# Both classes occur at every path, but credentials are more frequent at the risky paths.
_RISKY_PATHS = [".env", "config/prod.yaml"]
_QUIET_PATHS = ["docs/readme.md", "tests/fixtures.json", "yarn.lock"]
_PATHS = [*_RISKY_PATHS, *_QUIET_PATHS, "src/main.py", "forum", "web", ""]
# Identifier components and common credential placeholders.
_NAME_PARTS = "Access Account Banana Client Config Factory Garden Handler Manager Request Service Window".split()
_PLACEHOLDERS = """your_api_key_here <insert-token-here> changeme xxxxxxxxxxxxxxxxxxxx ******** ${SECRET_KEY}
    os.environ[ process.env.API_TOKEN REPLACE_WITH_PASSWORD example-secret-value get_password() settings.AUTH_TOKEN
    0000000000000000 [SECRET] undefined required""".split()


def _deterministic_int(salt: str, upper_bound: int) -> Column:
    return pmod(xxhash64("id", lit(salt)), lit(upper_bound)).cast("int")


def _deterministic_choice(salt: str, choices: list) -> Column:
    return elt(_deterministic_int(salt, len(choices)) + 1, *map(lit, choices))


def _concat_parts(*parts: Column | str) -> Column:
    return concat(*map(lit, parts))


def _column_prefix(column_name: str, length: int | Column) -> Column:
    return left(col(column_name), lit(length))


def starter_findings(spark: SparkSession, count: int = 8000) -> DataFrame:
    """Generate deterministic findings for ``train_secret_forest``. Add triaged findings with ``unionByName``."""
    digest = sha2(col("id").cast("string"), 512)
    base64 = regexp_replace(F.base64(unhex(digest)), r"\s", "")
    name_parts = [
        _deterministic_choice(f"part {index}", _NAME_PARTS) for index in range(3)
    ]
    seed_df = spark.range(count, numPartitions=4).withColumns(
        {
            "hex": digest,
            "base64": base64,
            "alphanumeric": translate(base64, "+/=", ""),
            "parts": array(*name_parts),
        }
    )

    hexadecimal = _column_prefix(
        "hex",
        _deterministic_choice("digest size", ["24", "32", "40", "64"]).cast("int"),
    )
    uuid = regexp_replace(
        _column_prefix("hex", 32), "(.{8})(.{4})(.{4})(.{4})(.*)", "$1-$2-$3-$4-$5"
    )
    size = 16 + _deterministic_int("size", 48)
    credentials = [
        _concat_parts(
            _deterministic_choice(
                "issuer", ["ghp_", "glpat-", "sk_live_", "sk-", "hf_", "AIza"]
            ),
            _column_prefix("alphanumeric", 36),
        ),
        _concat_parts("AKIA", upper(_column_prefix("alphanumeric", 16))),
        _concat_parts(
            "xoxb-",
            _deterministic_int("team", 10**9).cast("string"),
            "-",
            _column_prefix("alphanumeric", 24),
        ),
        _concat_parts(
            "eyJ",
            _column_prefix("alphanumeric", 33),
            ".eyJ",
            reverse("alphanumeric"),
            ".",
            _column_prefix("base64", 43),
        ),
        _concat_parts(
            "-----BEGIN PRIVATE KEY-----\n",
            repeat("base64", size),
            "\n-----END PRIVATE KEY-----",
        ),
    ]
    identifiers = [
        array_join("parts", ""),
        _concat_parts(array_join("parts", ""), size.cast("string")),
        upper(array_join("parts", "")),
        upper(array_join("parts", "_")),
        lower(concat_ws("-", "parts", size.cast("string"))),
        lower(array_join("parts", "/")),
        _concat_parts(
            "-----BEGIN PUBLIC KEY-----\n",
            repeat("base64", size),
            "\n-----END PUBLIC KEY-----",
        ),
        left(translate("hex", "abcdef", ""), 8 + _deterministic_int("digits", 16)),
    ]
    opaque_values = [
        hexadecimal,
        upper(hexadecimal),
        uuid,
        _column_prefix("alphanumeric", size),
        _column_prefix("base64", size),
    ]
    password = concat(
        _column_prefix("alphanumeric", 6 + _deterministic_int("password", 10)),
        _deterministic_choice("sign", ["7!", "#2", "$x", "4Q"]),
    )
    values_df = seed_df.withColumns(
        {
            "issued": _deterministic_choice("issued", credentials),
            "opaque": _deterministic_choice("opaque", opaque_values),
            "password": password,
            "name": _deterministic_choice("name", identifiers),
            "placeholder": _deterministic_choice("placeholder", _PLACEHOLDERS),
        }
    )

    def build_assignment_prefix(key_names: list[str]) -> Column:
        return concat(
            _deterministic_choice("label", key_names),
            _deterministic_choice("attachment", _ASSIGNMENT_SEPARATORS),
        )

    contexts_df = values_df.withColumns(
        {
            "as_secret": build_assignment_prefix(_SECRET_NAMES),
            "as_harmless": build_assignment_prefix(_HARMLESS_NAMES),
            "as_plain": build_assignment_prefix(_PLAIN_NAMES),
            "bare": lit(""),
            "in_url": _deterministic_choice(
                "login", ["postgres://app:", "https://deploy:", "amqp://guest:"]
            ),
        }
    )
    # Each case is (value column, context column, is_secret). An opaque value's label depends only on its key name.
    cases = [
        *(
            ("issued", context, True)
            for context in ("as_secret", "as_harmless", "as_plain", "bare")
        ),
        *[("opaque", "as_secret", True)] * 4,
        *(
            ("password", context, True)
            for context in ("as_secret", "as_secret", "in_url")
        ),
        *(
            ("opaque", context, False)
            for context in ("as_harmless", "as_harmless", "as_plain", "bare")
        ),
        *(
            ("name", context, False)
            for context in ("as_secret", "as_harmless", "as_plain", "bare")
        ),
        *(
            ("placeholder", context, False)
            for context in ("as_secret", "as_secret", "in_url")
        ),
        ("password", "as_plain", False),
    ]
    case_index = _deterministic_int("case", len(cases))
    candidate, context = (
        elt(case_index + 1, *(entry[field] for entry in cases)) for field in (0, 1)
    )
    is_secret = lit([label for _, _, label in cases])[case_index]
    path = when(
        is_secret, _deterministic_choice("path", _PATHS + _RISKY_PATHS)
    ).otherwise(_deterministic_choice("path", _PATHS + _QUIET_PATHS))
    return contexts_df.select(
        candidate.alias("candidate"),
        concat(_deterministic_choice("opening", _CONTEXT_PREFIXES), context).alias(
            "before"
        ),
        when(context == col("in_url"), "@db.example.org")
        .otherwise(_deterministic_choice("ending", _CONTEXT_SUFFIXES))
        .alias("after"),
        path.alias("path"),
        is_secret.alias("is_secret"),
    )
