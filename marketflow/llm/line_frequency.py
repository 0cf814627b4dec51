"""Quality rules: remove boilerplate lines shared by many of a host's documents and flag documents with too little left.

Uses only DataFrame operations. Counting shuffles only hashes and first groups by both line and text, so neither a large
host nor a very common line causes skew. Texts are shuffled once, by document, and only if the query selects them.
Depleted texts are also compared with each other, so content shared by near-duplicates isn't lost as boilerplate.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import length, split, xxhash64

from marketflow.llm.corpus import let, row_key
from marketflow.llm.near_copies import group_near_duplicates
from marketflow.llm.text_statistics import with_text_statistics
from marketflow.operators.frames import aggregate, unique_column_name, with_columns
from marketflow.operators.skew import broadcast_if_small, lookup_join, salted_join
from marketflow.session import checkpoint

# Ignore case, whitespace and digits when comparing lines.
_NORMALISED_LINE = r"lower(replace(regexp_replace(line, r'[0-9\t-\r]', ''), ' ', ''))"


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the quality rules.

    A line is boilerplate if its document frequency within a host exceeds both the count `line_documents` and the
    fraction `line_share`, or exceeds `always_documents` regardless of host size. A document with removed lines is
    depleted if it retains fewer than `kept_chars` characters or less than `kept_share` of its length. Every document
    must also have at least `words` words, with at most `repeat_percent` percent of them repeated.
    """

    line_documents: int = 3
    line_share: float = 0.005
    kept_chars: int = 100
    kept_share: float = 0.3
    words: int = 50
    repeat_percent: int = 50
    always_documents: int = 5


def apply_quality_rules(
    docs: DataFrame,
    host_col: str = "source",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add the columns from `with_text_statistics` and `remove_frequent_lines`, plus two quality flags.

    `base_failed` is true if the text is too short or too repetitive, which includes all null and empty texts. `kept`
    is true if the text passes those rules and is not depleted.
    """
    annotated = _remove_lines(
        with_text_statistics(docs),
        _find_boilerplate_lines(docs, host_col, thresholds),
        host_col,
        thresholds,
    )
    failed_expr = _fails_base_rules(thresholds)
    return with_columns(
        annotated, base_failed=failed_expr, kept=f"NOT ({failed_expr} OR depleted)"
    )


def remove_frequent_lines(
    docs: DataFrame,
    host_col: str = "source",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add `clean_text` (the text without its host's boilerplate lines), `n_removed_lines` and `depleted`.

    Identical texts count as one document, so exact duplicates don't inflate line frequencies. Rows with a null host
    are grouped as one host. Blank lines are preserved, null texts stay null, and ids may be null or duplicated.

    For each group of a host's near-duplicates that would be depleted, one representative is preserved: the row with
    the lowest id, preferring rows that are neither too short nor repetitive. It loses only the lines that are still
    boilerplate when its group counts as one document, or none if removing those would also deplete it.
    """
    return _remove_lines(
        docs, _find_boilerplate_lines(docs, host_col, thresholds), host_col, thresholds
    )


def _find_boilerplate_lines(
    docs: DataFrame, host_col: str, thresholds: QualityThresholds
) -> DataFrame:
    """Return the positions and lengths of the boilerplate lines for each `row_key` that has any."""
    lines = checkpoint(_hash_lines(docs, host_col))
    boilerplate = salted_join(
        lines,
        checkpoint(_find_frequent_lines(lines, thresholds)),
        "line",
        "inner",
        "documents",
    )
    removed_expr = "collect_set(struct(position, chars, line, excess))"
    removals = checkpoint(aggregate(boilerplate, ["row_key"], removed=removed_expr))
    depleted_texts = _deduplicate_texts(
        docs, removals.where(_is_depleted("removed", thresholds)), host_col, thresholds
    )
    joined = removals.join(_select_representatives(depleted_texts), "row_key", "left")
    adjusted_removals = with_columns(
        joined,
        removed="filter(removed, one -> own IS NULL OR NOT array_contains(own, one.line))",
    )
    return adjusted_removals.where(
        f"own IS NULL OR (size(removed) > 0 AND NOT ({_is_depleted('removed', thresholds)}))"
    ).drop("own")


def _deduplicate_texts(
    docs: DataFrame, removals: DataFrame, host_col: str, thresholds: QualityThresholds
) -> DataFrame:
    """Return one `node` per distinct (host, text) among the rows in `removals`, with its preferred row as `best`."""
    keyed_docs = docs.select(
        row_key(host_col), "doc_id", xxhash64(host_col), "text"
    ).toDF("row_key", "doc_id", "host", "text")
    docs_with_stats = with_text_statistics(
        keyed_docs.join(broadcast_if_small(removals), "row_key")
    )
    best_row_expr = f"min(struct({_fails_base_rules(thresholds)} AS failed, doc_id IS NULL AS unnamed, doc_id, row_key))"
    group_keys = ["host", xxhash64("host", "text").alias("node")]
    return checkpoint(
        aggregate(
            docs_with_stats,
            group_keys,
            best=best_row_expr,
            text="first(text)",
            removed="first(removed)",
        )
    )


def _select_representatives(depleted_texts: DataFrame) -> DataFrame:
    """Return each near-duplicate group's representative `row_key` and the lines only it makes frequent (`own`)."""
    members = depleted_texts.drop("text").join(
        group_near_duplicates(depleted_texts.select("node", "host", "text")), "node"
    )
    lines = members.selectExpr("root", "node", "inline(removed)")
    line_counts = aggregate(
        lines, ["root", "line", "excess"], members="count(DISTINCT node)"
    )
    exempt_lines = aggregate(
        line_counts, ["root"], own="collect_list(IF(members - 1 >= excess, line, NULL))"
    )
    return checkpoint(
        aggregate(members, ["root"], row_key="min(best).row_key")
        .join(exempt_lines, "root")
        .drop("root")
    )


def _fails_base_rules(thresholds: QualityThresholds) -> str:
    return f"n_words < {thresholds.words} OR 100 * n_repeat_words > {thresholds.repeat_percent} * n_words"


def _is_depleted(removed_col: str, thresholds: QualityThresholds) -> str:
    removed_chars = (
        f"aggregate({removed_col}.chars, 0L, (total, chars) -> total + chars.line + 1)"
    )
    total_chars = f"get({removed_col}, 0).chars.text"
    return f"{total_chars} - {removed_chars} < greatest({thresholds.kept_chars}, {thresholds.kept_share} * {total_chars})"


def _remove_lines(
    docs: DataFrame, removals: DataFrame, host_col: str, thresholds: QualityThresholds
) -> DataFrame:
    key_col = unique_column_name(docs, "row_key")
    removed_col = unique_column_name(docs, "removed")
    joined = docs.withColumn(key_col, row_key(host_col)).join(
        removals.toDF(key_col, removed_col), key_col, "left"
    )

    remaining_lines = f"transform(array_except(sequence(0, size(lines) - 1), {removed_col}.position), i -> lines[i])"
    clean_text = let(
        "lines", r"split(text, '\n')", rf"array_join({remaining_lines}, '\n')"
    )
    return with_columns(
        joined,
        clean_text=f"IF({removed_col} IS NULL, text, {clean_text})",
        n_removed_lines=f"BIGINT(coalesce(array_size({removed_col}), 0))",
        depleted=f"{removed_col} IS NOT NULL AND {_is_depleted(removed_col, thresholds)}",
    ).drop(key_col, removed_col)


def _hash_lines(docs: DataFrame, host_col: str) -> DataFrame:
    texts = docs.select(
        row_key(host_col),
        xxhash64(host_col),
        xxhash64("text"),
        length("text"),
        split("text", "\n"),
    )
    texts = texts.toDF("row_key", "host", "body", "text_chars", "lines")
    # With a non-outer explode, Spark would split every text twice more just to check that the array is non-empty.
    lines = texts.selectExpr("*", "posexplode_outer(lines) AS (position, line)").where(
        r"line RLIKE r'\S'"
    )
    chars_expr = "named_struct('line', length(line), 'text', text_chars) AS chars"
    return lines.selectExpr(
        "row_key",
        "host",
        "body",
        "position",
        chars_expr,
        f"xxhash64(host, {_NORMALISED_LINE}) AS line",
    )


def _find_frequent_lines(lines: DataFrame, thresholds: QualityThresholds) -> DataFrame:
    """Return each boilerplate `line`, its document count (`documents`) and the `excess` over its host's threshold."""
    host_counts = checkpoint(
        aggregate(lines, ["host"], host_documents="count(DISTINCT body)")
    )
    line_counts = aggregate(lines, ["host", "line"], documents="count(DISTINCT body)")
    min_threshold = min(thresholds.line_documents, thresholds.always_documents)
    candidate_lines = lookup_join(
        line_counts.where(f"documents > {min_threshold}"), host_counts, "host", "inner"
    )
    host_threshold = f"least(greatest({min_threshold}, floor({thresholds.line_share} * host_documents)), {thresholds.always_documents})"
    return candidate_lines.selectExpr(
        "line", "documents", f"BIGINT(documents - {host_threshold}) AS excess"
    ).where("excess > 0")
