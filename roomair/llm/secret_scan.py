"""Finding and masking credentials, with a random forest to tell them from their look-alikes.

A generous pattern proposes candidates, most of which are checksums, ids, names or placeholders. The
forest judges each by its length, its transitions between kinds of character, how much of it dictionary
words cover, the path of its document, and its neighbouring words.

Everything is a built-in expression. A scan stays within each row, so it needs no shuffle and no Python.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    floor,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    log2,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from roomair.functions.columns import bind, prevent_inlining, alias_columns
from roomair.llm.forest import Forest, fit_forest
from roomair.session import frozen

MASK = "[SECRET]"
CONTEXT_CHARS = 48

# A private key block; an assigned value that is not a URL; a password in a URL; a long run of token characters.
# Every unbounded repetition is possessive, so matching takes linear time.
CANDIDATE = r"""(?x) (?<![\w+/-]) (?:
      -----BEGIN[A-Z\x20]{1,30}KEY-----[\w+/=\s\\]*+-----END[A-Z\x20]{1,30}KEY-----
    | (?=[^\s"'=,;&][^\s"',;&]{7}) (?<=[=:\x20"'])
      (?<=[=:]\x20{0,2}["']|=\x20{0,2}|(?i:password|passwd|secret|token|key):\x20{0,2})
      (?![a-z+]{2,20}://) [^\s"',;&]++
    | (?<=:) [^\s:/@"']{6,}+ (?=@)
    | [\w+/-]{16,}+ (?:\.[\w-]{16,}+){0,2}+ ={0,2}+
)"""

# Common words of code, configuration and placeholders. A real credential is hardly covered by them.
_DICTIONARY = """access account action admin api app application array auth base buffer build button cache change
    check class client code com component config connection content context controller create data database date
    default delete dummy element enter env environ error event example factory fake field file form function get
    handler header here home http index info input insert item java key lib list load local login main manager
    message method model module name new node none null number object option org output page pass password path
    placeholder please private process project provider public python read redacted replace request resource response
    result sample secret server service session set setting source src state static store string system table
    template test text the this time todo token type update url user util value version view with word your""".split()
# Words that announce a credential, and words that announce something that only looks like one.
_SECRET_WORDS = "apikey auth authorization bearer credential key pass passphrase passwd password pwd secret token"
_HARMLESS_WORDS = """build checksum commit digest etag example fingerprint guid hash id integrity invoice md order
    public revision serial sha tracking uuid version"""
# Words in the paths of files that seldom hold live credentials, and of files that often do.
_LOW_RISK_PATH_WORDS = (
    "changelog doc example fixture lock mock readme sample sum test vendor"
)
_HIGH_RISK_PATH_WORDS = (
    "conf config credential deploy env ini pem prod properties secret setting yaml yml"
)
# The published beginnings of widely used kinds of credential.
_ISSUER_PREFIX = r"^(?:AKIA|ASIA|AIza|gh[opsu]_|github_pat_|glpat-|xox[abp]-|[rs]k_live_|sk-|hf_|npm_|eyJ|-.*PRIVATE)"


def _contains_keyword(text: Column, words: str) -> Column:
    """Whether one of the words occurs, alone or as part of a name such as ``API_KEY`` or ``apiKeys``."""
    return text.rlike(
        rf"(?:(?<![A-Za-z])|(?<=[a-z])(?=[A-Z]))(?i:(?:{'|'.join(words.split())})s?)(?![a-z])"
    )


def _build_features(
    candidate: Column, before: Column, after: Column, path: Column
) -> dict[str, Column]:
    """What the forest sees of a candidate. Shares are in twentieths, and the length on a logarithmic scale."""
    length = greatest(F.length(candidate), lit(1))

    def share(pattern: str) -> Column:
        return 20 * regexp_count(candidate, lit(pattern)) / length

    dictionary = "(?i)" + "|".join(sorted(_DICTIONARY, key=len, reverse=True))
    label = regexp_extract(before, r"""([\w.-]*+)(?:\s++is)?[\s"':=>(\]]*+\z""", 1)
    return {
        "length": least(4 * log2(length), lit(40)),
        "kind_changes": share(
            r"[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|\d(?=\D)|[\W_](?=[^\W_])"
        ),
        "letter_digit_changes": share(r"[A-Za-z](?=\d)|\d(?=[A-Za-z])"),
        "case_changes": share("[a-z](?=[A-Z])"),
        "repeats": share(r"(.)(?=\1)"),
        "digits": share(r"\d"),
        "hex_digits": share(r"\p{XDigit}"),
        "symbols": share(r"[\W_]"),
        "dictionary_coverage": 20
        - 20 * F.length(regexp_replace(candidate, dictionary, "")) / length,
        "issuer_prefix": candidate.rlike(_ISSUER_PREFIX),
        "quiet_path": _contains_keyword(path, _LOW_RISK_PATH_WORDS),
        "risky_path": _contains_keyword(path, _HIGH_RISK_PATH_WORDS),
        "assigned": before.rlike(r"""[=:]\s*+["']?\z"""),
        "secret_label": _contains_keyword(label, _SECRET_WORDS),
        "harmless_label": _contains_keyword(label, _HARMLESS_WORDS),
        "secret_nearby": _contains_keyword(
            concat_ws(" ", before, after), _SECRET_WORDS
        ),
        "harmless_nearby": _contains_keyword(
            concat_ws(" ", before, after), _HARMLESS_WORDS
        ),
        "in_url_login": before.rlike(r"://[^\s/]*:\z") & after.startswith("@"),
    }


def _context(before: Column, after: Column) -> tuple[Column, Column]:
    return substring(before, -CONTEXT_CHARS, CONTEXT_CHARS), substring(
        after, 1, CONTEXT_CHARS
    )


def _feature_array(*texts: Column) -> Column:
    return array(*(feature.cast("int") for feature in _build_features(*texts).values()))


def train_secret_forest(
    findings: DataFrame, n_trees: int = 32, depth: int = 8
) -> Forest:
    """Fit a forest to triaged findings: ``candidate``, the text ``before`` and ``after``, ``path`` and ``is_secret``.

    All findings are used. Null texts are empty, and findings without a verdict are ignored.
    """
    candidate, before, after, path = (
        coalesce(name, lit("")) for name in ("candidate", "before", "after", "path")
    )
    texts = candidate, *_context(before, after), path
    examples = findings.select(
        _feature_array(*texts).alias("features"),
        col("is_secret").alias("label"),
        xxhash64(*texts).alias("finding"),
    )
    with frozen(examples) as stored:
        return fit_forest(stored, len(_build_features(*texts)), n_trees, depth)


def scan_secrets(
    documents: DataFrame,
    forest: Forest,
    path: str | None = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Each row's ``doc_id``, ``n_candidates``, ``n_secrets``, its ``secrets``, and its ``text`` with those masked.

    A secret is a candidate that scores at least ``threshold``. It has its ``start`` and ``length`` in code
    points of the original text, counted from 0, and its ``score``. ``path`` names the column that says
    where a document came from; a null path counts as empty.

    A null text stays null and has no candidates. Repeated rows are each returned; other columns are ignored.
    """
    scanned = _score_and_mask_candidates(
        documents, [col("doc_id")], forest, path, threshold
    )
    lengths = zip_with(
        "gaps", "candidates", lambda gap, candidate: F.length(concat(gap, candidate))
    )

    def describe(ends: Column) -> Column:
        def finding(candidate: Column, number: Column) -> Column:
            length = F.length(candidate)
            score = col("scores")[number]
            return struct(
                (ends[number] - length).alias("start"),
                length.alias("length"),
                score.alias("score"),
            )

        return F.filter(
            transform("candidates", finding), lambda found: found["score"] >= threshold
        )

    return scanned.withColumn(
        "secrets", prevent_inlining(bind(_running_totals(lengths), describe))
    ).select(
        "doc_id",
        size("candidates").alias("n_candidates"),
        size("secrets").alias("n_secrets"),
        "secrets",
        col("masked").alias("text"),
    )


def mask_secrets(
    documents: DataFrame,
    forest: Forest,
    path: str | None = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Every row with all its columns, and the secrets in its ``text`` masked. Any ``n_chars`` follows a change."""
    # Under numbered names, the document's own columns cannot clash with those of the scan.
    carried = [
        col(f"`{name.replace('`', '``')}`").alias(f"column_{n}")
        for n, name in enumerate(documents.columns)
    ]
    columns = {name: col(f"column_{n}") for n, name in enumerate(documents.columns)}
    columns["text"] = col("masked")
    if "n_chars" in columns:
        columns["n_chars"] = when(
            col("masked") != col("text"), F.length("masked")
        ).otherwise(columns["n_chars"])
    return _score_and_mask_candidates(
        documents, carried, forest, path, threshold
    ).select(alias_columns(columns))


def _score_and_mask_candidates(
    documents: DataFrame,
    carried: list[Column],
    forest: Forest,
    path: str | None,
    threshold: float,
) -> DataFrame:
    """Each ``text`` with its ``candidates``, the ``gaps`` around them, their ``scores``, and itself ``masked``."""
    text = coalesce("text", lit(""))
    gaps = col("gaps")

    def score(candidate: Column, number: Column) -> Column:
        # A long name is a candidate itself, so the context has to run on through the adjacent candidates.
        before = concat_ws(
            "", get(gaps, number - 1), get("candidates", number - 1), gaps[number]
        )
        after = concat_ws(
            "", gaps[number + 1], get("candidates", number + 1), get(gaps, number + 2)
        )
        neighbours = array(*_context(before, after))
        features = bind(
            neighbours,
            lambda both: _feature_array(candidate, both[0], both[1], col("path")),
        )
        return forest.probability(features)

    def with_following(gap: Column, number: Column) -> Column:
        shown = when(get("scores", number) >= threshold, MASK).otherwise(
            get("candidates", number)
        )
        return concat_ws("", gap, shown)

    steps = {
        "candidates": regexp_extract_all(text, lit(CANDIDATE), 0),
        "gaps": when(size("candidates") > 0, split(text, CANDIDATE)).otherwise(
            array(text)
        ),
        "scores": transform("candidates", score),
        "masked": when(
            isnotnull("text"), array_join(transform(gaps, with_following), "")
        ),
    }
    origin = coalesce(col(path).cast("string"), lit("")) if path else lit("")
    rows = documents.select(*carried, "text", origin.alias("path"))
    for name, value in steps.items():
        rows = rows.withColumn(name, prevent_inlining(value))
    return rows


def _running_totals(values: Column) -> Column:
    """The running totals of an array, by adding at doubling distances. Appending one at a time would be quadratic."""

    def add_earlier(totals: Column, power: Column) -> Column:
        distance = F.pow(2, power).cast("int")
        return transform(
            totals,
            lambda total, number: total + zeroifnull(get(totals, number - distance)),
        )

    return bind(
        values,
        lambda own: aggregate(
            sequence(lit(0), floor(log2(size(own)))), own, add_earlier
        ),
    )
