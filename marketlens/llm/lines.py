"""Removal of later copies of repeated line runs.

The line ids of all documents form one sequence, in document order and with a gap after each
document.  Prefix doubling names every suffix by the first suffix that starts with the same
1, 2, 4, ... lines.  Suffixes of one name are an interval of the suffix array with that
common prefix.  Doubling goes on until all names are unique, so the last interval in which a
suffix is not the first tells where its longest earlier copy begins.  The common prefix of
the two is measured with the same names, longest first, and is a maximal repeated run.  The
lines of these runs are deleted.  A long line is a passage in itself: it goes if its own
name is another place.

Every step is a grouped count or a join on narrow rows; suffixes whose start occurs once drop
out, so each step has fewer rows than the one before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.columns import free_names, let
from marketlens.sources.stored import written

HAS_WORD = "[^\\x20\\x09-\\x0D]"
LONG_LINE = 35  # words


def _text(docs: DataFrame, text_col: str) -> Column:
    return F.coalesce(docs[text_col], F.lit(""))


def _has_words(line: Column, n: int) -> Column:
    gap = "[\\x20\\x09-\\x0D]"
    # Possessive, so that no line is searched twice; most are too short to be searched at all.
    return (F.length(line) >= 2 * n - 1) & line.rlike(
        f"^{gap}*+(?:{HAS_WORD}++{gap}++){{{n - 1}}}{HAS_WORD}")


def numbered_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   long_line: int = LONG_LINE) -> DataFrame:
    """(place, id, content, line, line_id, long) for each line that has a word.

    ``place`` counts on within a document, grows with the id and skips one number after each
    document; ``long`` marks lines of ``long_line`` words or more.  Rows equal in id and text
    count once.
    """
    text = _text(docs, text_col)
    kept = F.filter(F.transform(F.split(text, "\n"), lambda x, i: F.struct(
        i.alias("line"), F.when(x.rlike(HAS_WORD), F.xxhash64(x)).alias("line_id"),
        _has_words(x, long_line).alias("long"))),
        lambda e: e["line_id"].isNotNull())
    ordered = (docs.select(docs[id_col].alias("id"), F.xxhash64(text).alias("content"),
                           kept.alias("lines"))
               .dropDuplicates(["id", "content"]).orderBy("id", "content"))
    gap = F.array(F.lit(None))
    rows = ordered.select("id", "content", F.explode(F.concat("lines", gap)).alias("e"))
    return written(rows.select(F.monotonically_increasing_id().alias("place"), "id", "content", "e.*")
                   .where("line is not null"), "lines")


def _named(suffixes: DataFrame, *key: str) -> DataFrame:
    """The suffixes whose ``key`` occurs twice or more, with a ``name`` in its place."""
    names = (suffixes.groupBy(*key).agg(F.min("place").alias("name"), F.count("*").alias("n"))
             .where("n > 1").drop("n"))
    # As a table of its own, so that the join can split a line that fills many rows.
    names = written(names, "repeated")
    return written(suffixes.join(names, list(key)).drop(*key), "names")


def prefix_intervals(lines: DataFrame, min_lines: int) -> list[tuple[int, DataFrame]]:
    """(size, suffixes) for prefixes of 1, 2, 4, ... lines up to ``min_lines``, then of twice as
    many each time, until no two suffixes share one.

    ``suffixes`` has the ``place`` of every suffix whose first ``size`` lines occur twice or
    more, and as ``name`` the first place where they do.
    """
    named, size = _named(lines.select("place", "long", "line_id"), "line_id"), 1
    levels = []
    while not named.isEmpty():
        levels.append((size, named))
        # The next name comes from two shorter ones, which overlap where min_lines is reached.
        step = min(size, min_lines - size) if size < min_lines else size
        after = named.select((F.col("place") - step).alias("place"), F.col("name").alias("next"))
        longer = named.select("place", F.col("name").alias("here")).join(after, "place")
        named, size = _named(longer, "here", "next"), size + step
    return levels


def _runs(lines: DataFrame, min_lines: int) -> DataFrame:
    """(place, name, length) of each maximal later copy: ``length`` lines from ``place`` on equal
    those from ``name`` on.  Long lines that start no such copy are listed with length 1."""
    levels = prefix_intervals(lines, min_lines)
    runs = lines.select("place", F.col("place").alias("name"), F.lit(0).alias("length")).limit(0)
    long_lines = runs
    if levels:
        long_lines = levels[0][1].where("long and name < place").select("place", "name", F.lit(1).alias("length"))
    for size, suffixes in levels:
        if size >= min_lines:
            runs = runs.union(suffixes.where("name < place").select("place", "name", F.lit(size)))
    longest = written(runs.groupBy("place").agg(F.max(F.struct("length", "name")).alias("last"))
                      .select("place", "last.name", "last.length"), "copies")
    # A copy that only continues the one a line before is part of it.
    before = longest.where("length > 1").select((F.col("place") + 1).alias("place"), (F.col("name") + 1).alias("name"))
    runs = longest.join(before, ["place", "name"], "left_anti").withColumn("from_size", F.col("length"))
    for size, suffixes in reversed(levels[:-1]):
        here = suffixes.select(F.col("place").alias("here"), F.col("name").alias("here_name"))
        there = suffixes.select(F.col("place").alias("there"), F.col("name").alias("there_name"))
        same = (F.col("from_size") > size) & (F.col("here_name") == F.col("there_name"))
        runs = written(
            runs.join(here, F.col("place") + F.col("length") == F.col("here"), "left")
            .join(there, F.col("name") + F.col("length") == F.col("there"), "left")
            .select("place", "name", (F.col("length") + F.when(same, size).otherwise(0)).alias("length"),
                    "from_size"), "runs")
    return runs.drop("from_size").union(long_lines.join(longest, "place", "left_anti"))


def repeated_runs(lines: DataFrame, min_lines: int = 2) -> DataFrame:
    """Maximal later copies: (id, content, first_line, last_line, copied_from), where the
    last is the place of the earlier copy's first line.  Runs may overlap."""
    last = lines.select(F.col("place").alias("last"), F.col("line").alias("last_line"))
    return (_runs(lines, min_lines).join(lines, "place")
            .join(last, F.col("place") + F.col("length") - 1 == F.col("last"))
            .select("id", "content", F.col("line").alias("first_line"), "last_line",
                    F.col("name").alias("copied_from")))


def drop_repeated_lines(docs: DataFrame, min_lines: int = 2, id_col: str = "doc_id",
                        text_col: str = "text", removed_col: str | None = None,
                        long_line: int = LONG_LINE) -> DataFrame:
    """``docs`` without the later copies of repeated runs of ``min_lines`` lines or more, and
    of single lines of ``long_line`` words or more.

    The first copy, by id and then place in the text, stays.  Lines without a word stay and
    do not interrupt a run.  A text may become empty; its row stays.  Rows that repeat both
    id and text are one document and get the same result.  A null text stays null, a null
    id comes before all others.  ``removed_col`` names a column for the number of lines
    removed.
    """
    lines = numbered_lines(docs, id_col, text_col, long_line)
    copied = F.explode(F.sequence("place", F.col("place") + F.col("length") - 1)).alias("place")
    gone_col, key_col, found_key = free_names(docs, "gone", "key", "found_key")
    gone = (_runs(lines, min_lines).select(copied).distinct()
            .join(lines, "place").groupBy("id", "content")
            .agg(F.collect_list("line").alias(gone_col)))
    key = F.struct(docs[id_col].alias("id"), F.xxhash64(_text(docs, text_col)).alias("content"))

    def rest(all_lines: Column) -> Column:
        places = F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), F.col(gone_col))
        return F.array_join(F.transform(places, lambda i: F.get(all_lines, i)), "\n")

    found = gone.select(F.struct("id", "content").alias(found_key), gone_col)
    joined = docs.withColumn(key_col, key).join(
        found, F.col(key_col).eqNullSafe(F.col(found_key)), "left")
    text = F.when(F.col(gone_col).isNull(), F.col(text_col)).otherwise(
        let(F.split(F.col(text_col), "\n"), rest))
    columns = [text.alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns]
    if removed_col:
        columns.append(F.coalesce(F.size(gone_col), F.lit(0)).alias(removed_col))
    return joined.select(*columns)
