"""URL allowlists and blocklists, matched by hashed host and path expressions.

Each URL is expanded into every host suffix and path prefix that could match a rule. These are equi-joined
to the rules on the first four bytes of their SHA-256 digests, and matches are verified on the full digest.
The cost per URL is independent of the number of rules, which may be too many to broadcast.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    get,
    inline,
    left,
    length,
    lit,
    regexp_extract,
    right,
    sha2,
    split,
    struct,
    substring,
    transform,
    unhex,
)

from roomair.functions.columns import bind
from roomair.llm.corpus import ascii_lower
from roomair.operators.keyed import join_on

_VERDICTS = ("allow", "block")
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build a DataFrame from a short list of ``(verdict, host, path)`` rules."""
    rows = array(*(struct(*map(lit, rule)) for rule in rules))
    return spark.range(1).select(
        inline(rows.cast("array<struct<verdict: string, host: string, path: string>>"))
    )


def evaluate_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Return each row's ``page_id``, ``url``, ``host``, ``path``, best matching ``rule`` and ``verdict``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, includes any port, and has A-Z lowercased.
    The path continues up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    A rule (``host``, ``path``, ``verdict``) matches its host and all subdomains when its path is a prefix of
    the URL's path. The longest rule takes precedence; ties prefer block over allow, then the longer host.
    If no rule matches, ``rule`` is null and the verdict is ``default``. A null rule path is treated as
    empty. Rules with no host, or with a verdict other than allow or block, are ignored.
    Duplicate rows are preserved, and other columns are ignored.
    """
    rules = rules.filter((col("host") != "") & col("verdict").isin(*_VERDICTS)).select(
        ascii_lower("host").alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    )
    url = coalesce("url", lit(""))
    parsed_urls_df = pages.select(
        "page_id",
        "url",
        ascii_lower(regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
    )

    rule = concat("host", "path")
    precedence = struct(
        length(rule), col("verdict"), length("host"), rule.alias("rule")
    )
    hashed_rules_df = rules.select(
        *_digest_parts(rule, prefix_bytes, "rule_digest"),
        precedence.alias("precedence")
    )
    # Aggregate to one row per prefix, so it can be the only join key and hash collisions cannot cause fan-out.
    rules_by_prefix_df = (
        hashed_rules_df.groupBy("prefix", "rule_digest")
        .agg(F.max("precedence").alias("precedence"))
        .groupBy("prefix")
        .agg(collect_list(struct("rule_digest", "precedence")).alias("entries"))
    )

    expressions_df = _expand_url_expressions(
        parsed_urls_df.select("host", "path").distinct(), rules
    )
    digest_matches = F.filter(
        "entries", lambda entry: entry["rule_digest"] == col("digest")
    )
    best_matches_df = (
        expressions_df.select(
            "host", "path", *_digest_parts(col("expression"), prefix_bytes, "digest")
        )
        .transform(join_on, rules_by_prefix_df, ["prefix"])
        .groupBy("host", "path")
        .agg(F.max(get(digest_matches, 0)["precedence"]).alias("winner"))
    )
    return join_on(parsed_urls_df, best_matches_df, ["host", "path"], "left").select(
        *parsed_urls_df.columns,
        "winner.rule",
        coalesce("winner.verdict", lit(default)).alias("verdict")
    )


def _digest_parts(
    expression: Column, prefix_bytes: int, digest_alias: str
) -> tuple[Column, Column]:
    digest = unhex(sha2(expression, 256))
    return substring(digest, 1, prefix_bytes).alias("prefix"), digest.alias(
        digest_alias
    )


def _expand_url_expressions(parsed_urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Explode each URL into one row per candidate ``expression`` (host suffix plus path prefix).

    Candidates are limited to the host label counts, path lengths and final path characters found in the rules.
    This keeps the expansion small for any URL without missing matches, even for rules that end mid-segment.
    """
    label_counts, path_lengths, last_chars = rules.agg(
        collect_set(F.size(split("host", r"\."))),
        collect_set(length("path")),
        collect_set(right("path", lit(1))),
    ).first()
    host, path = col("host"), col("path")
    suffixes = transform(
        lit(label_counts).cast("array<int>"),
        lambda n: call_function("substring_index", host, lit("."), -n),
    )
    valid_lengths = bind(
        length(path),
        lambda size: F.filter(
            lit(path_lengths).cast("array<int>"), lambda n: n <= size
        ),
    )
    prefixes = F.filter(
        transform(valid_lengths, lambda n: left(path, n)),
        lambda prefix: right(prefix, lit(1)).isin(last_chars),
    )
    return (
        parsed_urls.withColumn("path_prefix", explode(prefixes))
        .withColumn("host_suffix", explode(array_distinct(suffixes)))
        .select(
            "host", "path", concat("host_suffix", "path_prefix").alias("expression")
        )
    )
