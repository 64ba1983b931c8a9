"""Corpus-wide deduplication of repeated runs of lines, using content-defined chunking."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.corpus import document_key, to_keyed_rows, let, unpack_rows
from starloom.operators.joins import join_lookup


def line_chunks(text: Column, window: int = 2) -> Column:
    """Split a text into chunks of lines, returned as an array of `first_line` (zero-based), `n_lines` and `hash`.

    A chunk starts at each strict local minimum of the rolling hash over the last `window` line hashes. Boundaries
    depend only on nearby lines, so insertions elsewhere do not shift them. Chunks average three lines and have at
    least two, unless the whole text has only one. Blank lines are neither hashed nor counted.
    """

    def find_boundaries(rolling: Column) -> Column:
        end = F.size(rolling)

        def is_boundary(line: Column) -> Column:
            is_local_min = F.get(rolling, line) < F.least(
                F.get(rolling, line - 1), F.get(rolling, line + 1)
            )
            return (
                (line == 0) | (line == end) | (line.between(2, end - 2) & is_local_min)
            )

        return F.filter(F.sequence(F.lit(0), end), is_boundary)

    def build_chunks(hashes: Column) -> Column:
        def build_chunk(start: Column, stop: Column) -> Column:
            chunk_hash = F.xxhash64(F.slice(hashes, start + 1, stop - start))
            return F.struct(
                start.alias("first_line"),
                (stop - start).alias("n_lines"),
                chunk_hash.alias("hash"),
            )

        boundaries = let(
            F.transform(hashes, lambda _, line: _rolling_hash(hashes, line, window)),
            find_boundaries,
        )
        return let(
            boundaries,
            lambda b: F.transform(
                F.slice(b, 2, F.size(b)), lambda stop, i: build_chunk(F.get(b, i), stop)
            ),
        )

    return let(_line_hashes(text), build_chunks)


def line_pairs(text: Column) -> Column:
    """Return each pair of consecutive non-blank lines with its rolling hash, in the same schema as `line_chunks`."""

    def build_pairs(hashes: Column) -> Column:
        def build_pair(_: Column, line: Column) -> Column:
            pair_hash = _rolling_hash(hashes, line + 1, 2)
            return F.struct(
                line.alias("first_line"),
                F.lit(2).alias("n_lines"),
                pair_hash.alias("hash"),
            )

        return F.transform(F.slice(hashes, 2, F.size(hashes)), build_pair)

    return let(_line_hashes(text), build_pairs)


def remove_repeated_chunks(docs: DataFrame, window: int = 2) -> DataFrame:
    """Deduplicate runs of two or more non-blank lines across the corpus, keeping the first occurrence.

    Occurrences are ordered by `doc_id` (nulls last), then by position in the document. Duplicate chunks from
    `line_chunks` are removed whole. The remaining `line_pairs` extend those matches across chunk boundaries and catch
    runs that contain no complete chunk. Hashes only select candidates; removal requires a byte-for-byte match with a
    complete earlier run. Each step aggregates before shuffling, so a run may occur in any fraction of the documents.

    Blank lines are ignored when matching. They are kept or removed with the preceding non-blank line, and leading
    blank lines with the first non-blank line.

    Returns all rows and columns, with `text` rewritten and `n_lines_removed` added or overwritten. A null text stays
    null, and a text with every line removed becomes empty. Rows with the same id and text count as one document and
    get the same result; different texts with the same id count as separate documents. Empty input gives empty output.
    """
    rows = to_keyed_rows(docs, document_key("text"))
    text = F.col("row.text")
    first_line = F.col("first_line")
    lines = F.col("lines")
    runs = _mark_repeats(_find_candidate_runs(rows, window))
    # The first occurrence of a chunk can still share some of its lines with other runs.
    first_runs = runs.filter(~F.col("is_repeat")).withColumn(
        "at", F.explode(F.sequence(F.lit(0), F.size(lines) - 2))
    )
    pair_cols = (first_line + F.col("at")).alias("first_line"), F.slice(
        lines, F.col("at") + 1, 2
    ).alias("lines")
    duplicates = runs.union(_mark_repeats(first_runs.select("key", *pair_cols))).filter(
        "is_repeat"
    )
    line_numbers = F.sequence(first_line, first_line + F.size(lines) - 1)
    removals = duplicates.groupBy("key").agg(
        F.array_distinct(F.flatten(F.collect_set(line_numbers))).alias("removed")
    )

    all_lines = F.split(text, "\n")
    removed_indices = F.col("removed")
    retained_lines = F.when(
        removed_indices.isNotNull(),
        let(all_lines, lambda arr: _drop_lines(arr, removed_indices)),
    )
    result_cols = {
        "text": F.coalesce(F.array_join("kept", "\n"), text),
        "n_lines_removed": F.when(removed_indices.isNull(), 0)
        .otherwise(F.size(all_lines) - F.size("kept"))
        .cast("long"),
    }
    return unpack_rows(
        join_lookup(rows, removals, "key").withColumn("kept", retained_lines),
        result_cols,
    )


def _find_candidate_runs(rows: DataFrame, window: int) -> DataFrame:
    """Return `key`, `first_line` and `lines` for each chunk or line pair whose hash occurs more than once.

    Pairs contained in a candidate chunk are excluded.
    """
    text = F.col("row.text")
    first_line = F.col("first_line")
    n_lines = F.col("n_lines")
    long_chunks = F.filter(
        line_chunks(text, window), lambda chunk: chunk["n_lines"] > 2
    )
    runs = rows.select("key", F.inline(F.concat(long_chunks, line_pairs(text))))
    duplicate_hashes = runs.groupBy("hash").count().filter(F.col("count") > 1)
    candidates = join_lookup(runs, duplicate_hashes, "hash", "left_semi")
    candidates_by_doc = candidates.groupBy("key").agg(
        F.collect_set(F.when(n_lines > 2, F.struct(first_line, n_lines))).alias(
            "chunks"
        ),
        F.collect_set(F.when(n_lines == 2, first_line)).alias("pairs"),
    )

    def get_pair_starts(chunk: Column) -> Column:
        return F.sequence(
            chunk["first_line"], chunk["first_line"] + chunk["n_lines"] - 2
        )

    def extract_runs(lines: Column) -> Column:
        def build_run(start: Column, length: Column | int) -> Column:
            return F.struct(
                start.alias("first_line"),
                F.slice(lines, start + 1, length).alias("lines"),
            )

        uncovered_pairs = F.array_except(
            "pairs", F.flatten(F.transform("chunks", get_pair_starts))
        )
        chunks = F.transform(
            "chunks", lambda chunk: build_run(chunk["first_line"], chunk["n_lines"])
        )
        return F.concat(
            chunks, F.transform(uncovered_pairs, lambda start: build_run(start, 2))
        )

    # Referencing the whole row lets this join share an exchange with the final join, so texts are shuffled only once.
    extracted_runs = let(
        F.col("row"), lambda row: let(_lines(row["text"]), extract_runs)
    )
    return join_lookup(rows, candidates_by_doc, "key", "inner").select(
        "key", F.inline(extracted_runs)
    )


def _mark_repeats(runs: DataFrame) -> DataFrame:
    """Add `is_repeat`, which is true if a run starts after the first occurrence of the same `lines` ends."""
    hashed = runs.withColumn("hash", F.xxhash64("lines"))
    first_line = F.col("first_line")
    start, end = (
        F.struct("key", line.alias("line"))
        for line in (first_line, first_line + F.size("lines"))
    )
    first_ends = hashed.groupBy("hash", "lines").agg(F.min(end).alias("first_end"))
    return join_lookup(hashed, first_ends, ["hash", "lines"], "inner").withColumn(
        "is_repeat", start >= F.col("first_end")
    )


def _drop_lines(all_lines: Column, indices: Column) -> Column:
    """Drop the lines at `indices`, which count only non-blank lines, along with their associated blank lines."""

    def get_remaining(offsets: Column) -> Column:
        def with_blanks(index: Column) -> Column:
            start = F.when(index == 0, 0).otherwise(F.get(offsets, index))
            return F.slice(all_lines, start + 1, F.get(offsets, index + 1) - start)

        return F.flatten(
            F.transform(
                F.array_except(F.sequence(F.lit(0), F.size(offsets) - 2), indices),
                with_blanks,
            )
        )

    non_blank_positions = F.array_compact(
        F.transform(all_lines, lambda line, i: F.when(_has_content(line), i))
    )
    return let(F.array_append(non_blank_positions, F.size(all_lines)), get_remaining)


def _has_content(line: Column) -> Column:
    return line.rlike(r"\S")


def _lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), _has_content)


def _line_hashes(text: Column) -> Column:
    return F.transform(_lines(text), lambda line: F.xxhash64(line))


def _rolling_hash(hashes: Column, line: Column, window: int) -> Column:
    terms = (
        _rotate_left(F.coalesce(F.get(hashes, line - lag), F.lit(0)), lag)
        for lag in range(window)
    )
    return reduce(lambda acc, term: acc.bitwiseXOR(term), terms)


def _rotate_left(value: Column, bits: int) -> Column:
    return F.shiftleft(value, bits).bitwiseOR(F.shiftrightunsigned(value, 64 - bits))
