"""Deduplicate runs of lines by winnowing over line hashes.

In each window of ``min_lines`` consecutive lines, the minimum hash is selected as a fingerprint.
Identical runs select the same line, so every duplicate shares a fingerprint with its original.
Each occurrence of a fingerprint is joined to its first occurrence, and the match is extended in
both directions. In a long run, the extensions of successive fingerprints overlap and cover it all.

A frequent line appears in many different contexts. Occurrences that do not fully match the first
are therefore also matched with each other, by grouping on their windows rather than pairwise.

A line may be a whole paragraph, so a run of fewer lines also qualifies if it has ``min_words``
words. Each of these short windows is fingerprinted as a whole and needs no extension.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.corpus import Corpus, broadcast_if_small, let, working_space
from tillcast.operators.joins import join_aggregates
from tillcast.sources.scratch import stage

WHITESPACE_CHARS = " \t\r\f\v"
# Roughly one sentence. Shorter text, such as a heading or a greeting, can easily repeat by chance.
MIN_WORDS = 8


def find_repeated_lines(
    docs: DataFrame, min_lines: int = 3, min_words: int = MIN_WORDS
) -> DataFrame:
    """Find lines that belong to a duplicate of an earlier run of lines.

    A run qualifies if it has at least ``min_lines`` lines or ``min_words`` whitespace-separated
    words. The earlier run may be in a previous document or in the same one, where the two may
    overlap. Lines are trimmed before comparison. Blank lines neither count toward nor interrupt
    a run, and are removed with the run that contains them.

    Returns one row per document: ``doc_id``, the remaining ``text``, and zero-based
    ``removed_lines``. Null texts stay null and texts too short for a qualifying run are unchanged.
    Any other duplicate row has all its lines removed. See ``tillcast.llm.corpus`` for edge cases.
    """
    return _remove_repeated_lines(docs, min_lines, min_words).select(
        "doc_id", "text", "removed_lines"
    )


def drop_repeated_lines(
    docs: DataFrame, min_lines: int = 3, min_words: int = MIN_WORDS
) -> DataFrame:
    """Remove the lines flagged by ``find_repeated_lines`` from each document.

    Documents that become blank as a result are dropped. All other columns are unchanged.
    """
    has_content = F.btrim("text", F.lit(WHITESPACE_CHARS + "\n")) != ""
    deduplicated = _remove_repeated_lines(docs, min_lines, min_words).where(
        (F.size("removed_lines") == 0) | has_content
    )
    updated_doc = F.col("document").withField("text", F.col("text"))
    return deduplicated.select(updated_doc.alias("document")).select("document.*")


def _remove_repeated_lines(
    docs: DataFrame, min_lines: int, min_words: int
) -> DataFrame:
    if min_lines < 1 or min_words < 1:
        raise ValueError("a run needs at least one line and one word")
    corpus = Corpus.of(docs)
    with working_space(docs.sparkSession) as stage_result:
        line_metadata = stage(
            _extract_line_metadata(corpus.texts, min_words), "line-hashes"
        )
        occurrences = stage(_winnow(line_metadata, min_lines), "line-fingerprints")
        long_runs = _find_repeated_runs(occurrences, min_lines).select(
            "key",
            F.get("numbers", "first").alias("first"),
            F.get("numbers", "last").alias("last"),
        )
        short_windows = stage(
            _build_short_windows(line_metadata, min_lines, min_words), "narrow-windows"
        )
        short_runs = _exclude_first_occurrences(
            short_windows, "fingerprint", F.col("first")
        ).select(*long_runs.columns)
        line_numbers = F.sequence("first", "last")
        lines = long_runs.union(short_runs).select(
            "key", F.explode(line_numbers).alias("line")
        )
        removed = lines.groupBy("key").agg(
            F.sort_array(F.collect_set("line")).alias("removed")
        )
        removed = stage_result(removed, "repeated-lines")
    removed = broadcast_if_small(removed, 1 + F.size("removed"))

    def rebuild_text(all_lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(all_lines) - 1), "removed"
        )
        return F.array_join(F.transform(retained_indices, lambda i: all_lines[i]), "\n")

    text = F.when(F.isnull("removed"), F.col("document.text"))
    return corpus.rows.join(removed, "key", "left").select(
        "doc_id",
        "document",
        text.otherwise(let(F.split("text", "\n"), rebuild_text)).alias("text"),
        F.coalesce("removed", F.array().cast("array<int>")).alias("removed_lines"),
    )


def _extract_line_metadata(texts: DataFrame, min_words: int) -> DataFrame:
    """Return each non-blank line's hash, line number and word count (capped at ``min_words``)."""

    def build_line_struct(line: Column, line_number: Column) -> Column:
        n_words = F.size(F.split(line, f"[{WHITESPACE_CHARS}]+", min_words))
        fields = (
            F.xxhash64(line).alias("hash"),
            line_number.alias("number"),
            n_words.alias("words"),
        )
        return F.when(line != "", F.struct(*fields))

    trimmed_lines = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(WHITESPACE_CHARS))
    )
    return texts.select(
        "key",
        F.array_compact(F.transform(trimmed_lines, build_line_struct)).alias("lines"),
    )


def _build_short_windows(
    line_metadata: DataFrame, min_lines: int, min_words: int
) -> DataFrame:
    """Return one row per run with fewer than ``min_lines`` lines and at least ``min_words`` words.

    Each run spans lines ``first`` to ``last``. A run is skipped if it still has enough words
    whichever end line is dropped: those two shorter runs cover it and repeat whenever it does.
    """
    lines = F.col("lines")

    def build_window_if_needed(run: Column) -> Column:
        first = F.element_at(run, 1)
        last = F.element_at(run, -1)
        excess_words = F.aggregate(
            run, F.lit(-min_words), lambda total, line: total + line["words"]
        )
        window = F.struct(
            F.xxhash64(run["hash"]).alias("fingerprint"),
            first["number"].alias("first"),
            last["number"].alias("last"),
        )
        return F.when(
            (excess_words >= 0)
            & (excess_words < F.greatest(first["words"], last["words"])),
            window,
        )

    def build_windows(width: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(lines) - width + 1)
        runs = F.transform(starts, lambda start: F.slice(lines, start, width))
        return F.array_compact(F.transform(runs, build_window_if_needed))

    max_width = F.least(F.size(lines), F.lit(min_lines - 1))
    windows = F.when(
        max_width > 0,
        F.flatten(F.transform(F.sequence(F.lit(1), max_width), build_windows)),
    )
    return line_metadata.select("key", F.inline(windows))


def _winnow(line_metadata: DataFrame, window: int) -> DataFrame:
    """Return one row per window minimum, with the ``hashes`` and ``numbers`` of its context lines.

    Both arrays extend ``window - 1`` lines on each side and are null-padded at document boundaries.
    """

    def extract_contexts(lines: Column) -> Column:
        def find_min_position(start: Column) -> Column:
            hashes = F.slice(lines, start, window)["hash"]
            return start + F.array_position(hashes, F.array_min(hashes)).cast("int") - 1

        starts = F.sequence(F.lit(1), F.size(lines) - window + 1)
        positions = F.array_distinct(F.transform(starts, find_min_position))
        null_line = F.lit(None).cast("struct<hash: long, number: int, words: int>")
        padding = F.array_repeat(null_line, window - 1)
        contexts = let(
            F.concat(padding, lines, padding),
            lambda padded: F.transform(
                positions, lambda pos: F.slice(padded, pos, 2 * window - 1)
            ),
        )
        return F.when(F.size(lines) >= window, contexts)

    return line_metadata.select(
        "key", F.explode(extract_contexts(F.col("lines"))).alias("lines")
    ).select(
        "key",
        F.col("lines")[window - 1]["hash"].alias("fingerprint"),
        F.col("lines.hash").alias("hashes"),
        F.col("lines.number").alias("numbers"),
    )


def _find_repeated_runs(occurrences: DataFrame, window: int) -> DataFrame:
    """Return repeated runs as inclusive ``first`` and ``last`` indices into ``numbers``."""
    centre = window - 1
    duplicates = _exclude_first_occurrences(
        occurrences, "fingerprint", F.get("numbers", centre), "hashes"
    )
    hash_matches = F.zip_with(
        "hashes", "earliest.hashes", lambda left, right: left == right
    )
    mismatches = F.transform(
        hash_matches, lambda is_match, i: F.when(~is_match.eqNullSafe(True), i)
    )
    extended = duplicates.select(
        "key",
        "hashes",
        "numbers",
        F.coalesce(F.array_max(F.slice(mismatches, 1, window)) + 1, F.lit(0)).alias(
            "first"
        ),
        F.coalesce(
            F.array_min(F.slice(mismatches, window, window)) - 1, F.lit(2 * centre)
        ).alias("last"),
    )
    extended = stage(extended, "line-matches")
    runs_matching_first = extended.where(F.col("last") - F.col("first") >= centre)

    start = F.col("start")
    windows = extended.withColumn(
        "start", F.explode(F.sequence(F.lit(0), F.lit(centre)))
    )
    unmatched = windows.where(
        (start < F.col("first")) | (start + centre > F.col("last"))
    )
    is_full_window = F.isnotnull(F.get("hashes", start)) & F.isnotnull(
        F.get("hashes", start + centre)
    )
    candidate_runs = unmatched.where(is_full_window).select(
        "key",
        "numbers",
        start.alias("first"),
        (start + centre).alias("last"),
        F.concat_ws(
            ",", F.slice("hashes", start + 1, window).cast("array<string>")
        ).alias("run"),
    )
    runs_matching_others = _exclude_first_occurrences(
        candidate_runs, "run", F.get("numbers", "first")
    )
    columns = ("key", "numbers", "first", "last")
    return runs_matching_first.select(*columns).union(
        runs_matching_others.select(*columns)
    )


def _exclude_first_occurrences(
    df: DataFrame, group_col: str, line_number: Column, *extra_cols: str
) -> DataFrame:
    """Drop the first row per ``group_col`` and attach it to the remaining rows as ``earliest``."""
    with_line = df.withColumn("line", line_number)
    first_occurrences = with_line.groupBy(group_col).agg(
        F.min(F.struct("key", "line", *extra_cols)).alias("earliest"),
        F.count("*").alias("n"),
    )
    joined = join_aggregates(
        with_line, first_occurrences.where("n > 1").drop("n"), [group_col]
    )
    return joined.where("key != earliest.key OR line != earliest.line")
