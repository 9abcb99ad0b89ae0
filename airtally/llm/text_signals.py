"""Counts that describe a text's form, from built-in functions alone and in about linear time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.llm.columns import WORD_PATTERN, count_covered_positions, let, split_words

REPEAT_WINDOW = 8
SYMBOL_PATTERN = r"[#*$%&|<>]"
UPPERCASE_PATTERN = r"\p{Lu}"
NON_LETTER_PATTERN = r"[^a-z\x20\x09-\x0D\p{L}\p{M}]"
NON_ALPHA_WORD_PATTERN = rf"{NON_LETTER_PATTERN}(?<!\S.){NON_LETTER_PATTERN}*+(?!\S)"
# A closing mark right after a word, followed by a new sentence or the end of the line.
SENTENCE_END_PATTERN = r"[.!?。](?<=[\p{L}\p{N}\"')].)(?= \p{L}|\s*$|\r?\n)"

# The commonest function words of English, German, French and Spanish.
FUNCTION_WORDS = """
    the of and to a in is that it for was on with as by at be this from or are have not
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine als auch
    de la le et les en un du une que est pour qui dans par plus pas au sur
    el y los del se las por con no una su para es al lo como
""".split()


def text_signals(docs: DataFrame, key: Column, text: Column) -> DataFrame:
    """One row per document: its ``key`` and these counts, all 0 for an empty text.

    - ``n_words``, ``n_distinct_words``, and ``word_chars``, the code points in words;
    - ``n_symbols``, ``n_capitals`` and ``n_non_letters`` among those code points;
    - ``n_lines`` that hold a word, and ``n_dup_lines`` of them that equal an earlier one;
    - ``n_repeat_words`` inside eight-word windows that the text holds more than once;
    - ``n_echo_words`` that equal the word before them;
    - ``n_function_words``, ``n_letterless_words`` and ``n_sentences``.
    """
    texts = docs.select(key.alias("key"), text.alias("text"))
    words = F.col("words")
    lines = F.col("lines")
    hashes = F.col("hashes")
    parts = texts.withColumns(
        {
            "words": split_words(F.col("text")),
            "lines": F.filter(
                F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    ).withColumn("hashes", F.transform(words, lambda word: F.xxhash64(word)))

    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count("text", F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": let(
            _hash_word_windows(hashes), _count_words_in_repeated_windows
        ),
        "n_lines": F.size(lines),
        "n_distinct_words": F.size(F.array_distinct(hashes)),
        "n_echo_words": F.size(
            F.filter(hashes, lambda word, n: word == F.get(hashes, n - 1))
        ),
        "n_function_words": F.size(
            F.filter(words, lambda word: word.isin(FUNCTION_WORDS))
        ),
        "n_letterless_words": F.regexp_count("text", F.lit(NON_ALPHA_WORD_PATTERN)),
        "n_capitals": F.regexp_count("text", F.lit(UPPERCASE_PATTERN)),
        "n_non_letters": F.regexp_count("text", F.lit(NON_LETTER_PATTERN)),
        "n_sentences": F.regexp_count("text", F.lit(SENTENCE_END_PATTERN)),
    }
    return parts.select(
        "key", *(count.cast("long").alias(name) for name, count in counts.items())
    )


def _hash_word_windows(word_hashes: Column) -> Column:
    """Hash all windows by doubling: pairs of words, pairs of pairs, and pairs of those."""

    def doubled(hashes: Column, width: int) -> Column:
        def paired(halves: Column) -> Column:
            count = F.greatest(F.size(halves) - width, F.lit(0))
            left = F.slice(halves, 1, count)
            right = F.slice(halves, width + 1, count)
            return F.zip_with(left, right, lambda a, b: F.xxhash64(a, b))

        return let(hashes, paired)

    hashes, width = word_hashes, 1
    while width < REPEAT_WINDOW:
        hashes, width = doubled(hashes, width), 2 * width
    return hashes


def _count_words_in_repeated_windows(windows: Column) -> Column:
    """Sorting brings equal windows together; most texts have none and skip it."""

    def repeated(ordered: Column) -> Column:
        def has_twin(window: Column, n: Column) -> Column:
            before = F.get(ordered, n - 1)
            after = F.get(ordered, n + 1)
            return (window["hash"] == before["hash"]) | (
                window["hash"] == after["hash"]
            )

        return F.filter(ordered, has_twin)["start"]

    placed = F.transform(
        windows, lambda value, n: F.struct(value.alias("hash"), n.alias("start"))
    )
    starts = F.sort_array(let(F.sort_array(placed), repeated))
    all_differ = F.size(F.array_distinct(windows)) == F.size(windows)
    return F.when(all_differ, 0).otherwise(
        count_covered_positions(starts, REPEAT_WINDOW)
    )
