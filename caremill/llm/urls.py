"""URL filtering by explicit rules and by a learned tree of path templates, all in Spark SQL.

Each host's paths form a tree, which is built level by level from counts of distinct paths:

1. Numbers and identifiers in a segment become wildcards, and segments with few URLs become ``*``.
2. Sibling branches with a similar rate of bad labels are merged, along with their subtrees.
3. Each leaf is a template. It is blocked if its rate of bad labels, smoothed towards the host's
   rate, reaches the purity threshold. The verdict also applies to the template's unlabelled URLs.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    floor,
    format_string,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    split,
    sqrt,
    translate,
    try_divide,
    when,
)

from caremill.functions.columns import column, columns_except, unique_column_name
from caremill.llm.batches import sanitize_text
from caremill.operators.joins import lookup_join, union_all
from caremill.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Keywords that indicate gambling, pharmacy, adult and advertising sites. Matched as whole words.
SPAM_WORDS = """
    casino poker bets betting lottery pills viagra adult porn xxx escort ads adserver spam warez
""".split()
MAX_SYMBOL_RATIO = 0.05

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Long strings containing a digit: hexadecimal IDs, such as hashes and UUIDs, and opaque tokens.
_IDENTIFIER_PATTERN = (
    r"(?<=/)(?=[^/.\d]*\d)(?:[\p{XDigit}-]{16,}|\p{Alnum}{20,})(?![^/.])"
)
_COUNT_COLUMNS = ("urls", "labelled", "bad")


@dataclass(frozen=True)
class UrlRule:
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"A verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}."
            )

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for building the template tree and blocking templates."""

    # Maximum tree depth. Deeper paths are truncated and end in ``**``.
    depth: int = 8
    # A segment with fewer URLs becomes a wildcard, and one with fewer labels is not merged by rate.
    min_support: int = 5
    # A branch more than this many standard errors from its siblings' pooled rate is an outlier.
    max_deviation: float = 2.58
    # Number of rate buckets. Outlier branches in the same bucket are merged.
    bands: int = 5
    # The prior rate for an unknown host, and the weight of a prior as a pseudo-count of labels.
    base_rate: float = 0.1
    smoothing: float = 5.0
    min_purity: float = 0.8


DEFAULT_TREE_SETTINGS = TreeSettings()


def filter_urls(
    pages_df: DataFrame,
    rules: Sequence[UrlRule] = (),
    label_column: str | None = None,
    settings: TreeSettings = DEFAULT_TREE_SETTINGS,
    url_column: str = "url",
) -> DataFrame:
    """Add each URL's ``host``, ``path``, ``rule``, ``template``, ``purity`` and ``verdict``.

    The longest matching rule takes precedence, with ties broken by rule order. If no rule matches,
    the template determines the verdict. The tree is trained on the rules' verdicts, falling back to
    ``label_column`` (true means bad). Templates with no labels are allowed.

    A URL that is null or has no ``://`` gets an empty host and path. Duplicate rows are counted and
    preserved, and empty input produces empty output.
    """
    label = (
        column(label_column).cast("boolean")
        if label_column
        else lit(None).cast("boolean")
    )
    verdicts_df = apply_rules(
        pages_df.select(column(url_column).alias("url"), label.alias("label")), rules
    )
    labelled_df = verdicts_df.withColumn(
        "is_bad", coalesce(col("verdict") == BLOCK, "label")
    )
    shape_column = unique_column_name(pages_df, "shape")
    templates_df = learn_templates(labelled_df, settings).withColumnRenamed(
        "shape", shape_column
    )

    df = apply_rules(pages_df, rules, url_column)
    base_columns = columns_except(df, ["template", "purity"])
    df = df.select(
        *base_columns, _normalize_path("path", settings.depth).alias(shape_column)
    )
    template_verdict = when(col("purity") >= settings.min_purity, BLOCK).otherwise(
        ALLOW
    )
    scored_df = lookup_join(df, templates_df, ["host", shape_column]).select(
        *base_columns, "template", "purity"
    )
    return scored_df.withColumn("verdict", coalesce("verdict", template_verdict))


def weak_spam_label(url_column: str = "url", html_column: str = "html") -> Column:
    """Return a weak spam label based on URL keywords and the ratio of symbols in the page text.

    Intended for crawls with no better labels. It is noisy for individual pages, which is why only
    high-purity templates are blocked. It is null if the URL has no spam word and the HTML is null.
    """
    has_spam_word = sanitize_text(url_column).rlike(
        rf"(?i)(?<![a-z])({'|'.join(SPAM_WORDS)})(?![a-z])"
    )
    visible_text = regexp_replace(column(html_column), r"<[^<>]*+>", "")
    symbol_count = length(visible_text) - length(translate(visible_text, "#*$%|!", ""))
    return has_spam_word | (symbol_count > MAX_SYMBOL_RATIO * length(visible_text))


def apply_rules(
    pages_df: DataFrame, rules: Sequence[UrlRule], url_column: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, and the best matching ``rule`` and its ``verdict`` (null if none)."""
    host, path = (
        regexp_extract(sanitize_text(url_column), _HOST_AND_PATH_PATTERN, n)
        for n in (1, 2)
    )
    url_parts = {
        "host": translate(host, ascii_uppercase, ascii_lowercase),
        "path": path,
    }
    rule_name = verdict = when(lit(False), "")
    for rule in sorted(rules, key=lambda rule: -len(rule.name)):
        host_matches = (col("host") == rule.host) | col("host").endswith(
            f".{rule.host}"
        )
        is_match = host_matches & col("path").startswith(rule.path)
        rule_name = rule_name.when(is_match, rule.name)
        verdict = verdict.when(is_match, rule.verdict)
    return pages_df.withColumns(url_parts).withColumns(
        {"rule": rule_name, "verdict": verdict}
    )


def learn_templates(
    urls_df: DataFrame, settings: TreeSettings = DEFAULT_TREE_SETTINGS
) -> DataFrame:
    """Learn the ``template`` and ``purity`` of each host's normalised paths (``shape``).

    The input needs ``host``, ``path`` and ``is_bad`` columns. URLs are partially aggregated before
    the first shuffle, and no step moves all of a host's rows into one task.
    """
    frontier_df = materialize(
        urls_df.groupBy("host", _normalize_path("path", settings.depth).alias("shape"))
        .agg(count("*"), count("is_bad"), count_if("is_bad"))
        .toDF("host", "shape", *_COUNT_COLUMNS)
        .withColumns({"template": lit(""), "depth": regexp_count("shape", lit("/"))})
    )
    completed_dfs = []
    for level in range(1, (frontier_df.agg(F.max("depth")).first()[0] or 0) + 1):
        completed_dfs.append(frontier_df.where(col("depth") < level))
        frontier_df = materialize(
            _extend_templates(frontier_df.where(col("depth") >= level), level, settings)
        )
    shapes_df = union_all([*completed_dfs, frontier_df])

    def smooth_rate(prior: Column | float) -> Column:
        weight = settings.smoothing
        return (col("bad") + prior * weight) / (col("labelled") + weight)

    leaves_df = _sum_counts(shapes_df, "host", "template")
    priors_df = _sum_counts(leaves_df, "host").select(
        "host", smooth_rate(settings.base_rate).alias("prior")
    )
    purity = when(col("labelled") > 0, smooth_rate(col("prior"))).alias("purity")
    purity_df = lookup_join(leaves_df, priors_df, ["host"]).select(
        "host", "template", purity
    )
    scored_df = lookup_join(shapes_df, purity_df, ["host", "template"])
    return scored_df.select("host", "shape", "template", "purity")


def _normalize_path(path_column: str, depth: int) -> Column:
    """Truncate a path to ``depth`` segments and replace identifiers and numbers with wildcards."""
    truncated = regexp_replace(
        path_column, rf"(?s)^((?:/[^/]*+){{{depth - 1}}})/[^/]*+/.*", "$1/**"
    )
    return regexp_replace(
        regexp_replace(truncated, _IDENTIFIER_PATTERN, "<id>"), r"\d+", "<n>"
    )


def _extend_templates(
    shapes_df: DataFrame, level: int, settings: TreeSettings
) -> DataFrame:
    """Merge similar sibling segments at ``level`` and append the merged branch to each template."""
    node_keys = ["host", "template"]
    shapes_df = shapes_df.withColumn("segment", split("shape", "/")[level])
    branches_df = _sum_counts(shapes_df, *node_keys, "segment")
    bad_rate = try_divide("bad", "labelled")
    nodes_df = _sum_counts(branches_df, *node_keys).select(
        *node_keys, bad_rate.alias("pooled")
    )

    pooled_rate = col("pooled")
    tolerance = settings.max_deviation * sqrt(
        try_divide(pooled_rate * (1 - pooled_rate), "labelled")
    )
    rate_bucket = least(floor(bad_rate * settings.bands), lit(settings.bands - 1))
    group_key = (
        when(col("urls") < settings.min_support, "*")
        .when(col("labelled") < settings.min_support, concat(lit("/"), "segment"))
        .when(F.abs(bad_rate - pooled_rate) <= tolerance, "alike")
        .otherwise(rate_bucket.cast("string"))
    )
    grouped_df = lookup_join(branches_df, nodes_df, node_keys).select(
        *node_keys, "segment", group_key.alias("group")
    )
    first_segment = F.min("segment")
    other_count = count("*") - 1
    branch_name = (
        when(col("group") == "*", "*")
        .when(other_count > 0, format_string("{%s,+%d}", first_segment, other_count))
        .otherwise(first_segment)
    )
    branch_names_df = grouped_df.groupBy(*node_keys, "group").agg(
        branch_name.alias("branch")
    )
    merged_df = lookup_join(grouped_df, branch_names_df, [*node_keys, "group"]).drop(
        "group"
    )
    return (
        lookup_join(shapes_df, merged_df, [*node_keys, "segment"])
        .withColumn("template", concat_ws("/", "template", "branch"))
        .drop("segment", "branch")
    )


def _sum_counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
