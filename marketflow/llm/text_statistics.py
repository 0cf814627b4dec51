"""Per-document statistics for detecting low-quality text, computed with SQL expressions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow.llm.corpus import let, with_struct_fields, split_words


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add five count columns, all 0 for null or empty text. Words are split on ASCII whitespace.

    - `n_words`, `word_chars`: number of words and their total length in code points
    - `n_symbols`: occurrences of the characters `#*$%&|<>`
    - `n_dup_lines`: non-blank lines that duplicate an earlier line
    - `n_repeat_words`: words covered by a trigram that occurs more than once in the text
    """
    lines = r"filter(split(coalesce(text, ''), '\n'), line -> line RLIKE r'\S')"
    count_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(array_join(words, ''))",
        "n_symbols": "regexp_count(coalesce(text, ''), '[#*$%&|<>]')",
        "n_dup_lines": let("lines", lines, "size(lines) - size(array_distinct(lines))"),
        "n_repeat_words": f"IF(size(words) > 3, {_count_repeated_words('words')}, 0)",
    }
    fields = ", ".join(
        f"'{name}', BIGINT({expr})" for name, expr in count_exprs.items()
    )
    return with_struct_fields(
        docs, F.expr(let("words", split_words("text"), f"named_struct({fields})"))
    )


def _count_repeated_words(words: str) -> str:
    # Sorting by hash makes duplicate trigrams adjacent, so long texts take O(n log n) and need no shuffle.
    trigram = f"named_struct('hash', xxhash64({words}[i], {words}[i + 1], {words}[i + 2]), 'first', i)"
    sorted_trigrams = (
        f"sort_array(transform(sequence(0, size({words}) - 3), i -> {trigram}))"
    )
    duplicates = "filter(runs, (run, i) -> run.hash = get(runs, i - 1).hash OR run.hash = get(runs, i + 1).hash)"
    covered_positions = f"flatten(transform({duplicates}, run -> array(run.first, run.first + 1, run.first + 2)))"
    return let("runs", sorted_trigrams, f"size(array_distinct({covered_positions}))")
