"""Remove passages that occur more than once anywhere in a corpus.

Every string of ``LENGTH`` bytes that starts at two places is found, whatever
documents it lies in. Each such string holds the same rarest part (the least
hash among its parts of ``PART`` bytes), so equal strings meet under the hash
of that part. Neighbouring strings with one rarest part travel together as a
stretch. Parts that occur once are done. Of every other part, each different
stretch goes through a suffix array, and two copies of it where it occurs more
than once. Copies that follow each other in the same two texts go there as one
run, since stretches overlap. A part that very many different stretches hold is
too short to tell them apart: those are cut anew by longer parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.llm.shingles import range_hashes
from roadpulse.llm.storage import stored
from roadpulse.llm.suffix_sort import repeated_starts
from roadpulse.operators.joins import broadcast_if_small

LENGTH = 200
PART = 64
# Bytes of one suffix array, on average, and the most different stretches that one part may bring.
ARRAY_BYTES = 1_000_000
MOST_OF_A_PART = 5000
# Runs of copies are cut wherever a text passes a multiple of this.
RUN_BYTES = 50_000


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` neighbouring values (van Herk)."""
    n = len(values) - width + 1
    blocks = np.pad(values, (0, -len(values) % width), constant_values=values.max()).reshape(-1, width)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[:n], forward[width - 1:width - 1 + n])


def stretches(data: np.ndarray, part: int) -> tuple[np.ndarray, ...]:
    """Hash of the rarest part, hash of the bytes, first string and number of strings of each stretch.

    The leftmost occurrence counts, so no string repeats within a stretch.
    """
    if len(data) < LENGTH:
        return tuple(np.zeros(0, np.uint64) for _ in range(4))
    starts = np.arange(len(data) - part + 1)
    hashes = range_hashes(data, starts, starts + part)
    least = _sliding_minimum(hashes, LENGTH - part + 1)
    new = (least[1:] != least[:-1]) | (hashes[:len(least) - 1] == least[:-1])
    first = np.append(0, np.flatnonzero(new) + 1)
    count = np.diff(np.append(first, len(least)))
    return least[first], range_hashes(data, first, first + count + LENGTH - 1), first, count


def _bytes(text: str | bytes) -> np.ndarray:
    return np.frombuffer(text if isinstance(text, bytes) else text.encode("utf-8", "surrogatepass"), np.uint8)


def _find_stretches(docs: DataFrame, part_length: int) -> DataFrame:
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [stretches(_bytes(t), part_length) for t in batch["text"]]
            if found:
                part, whole, first, count = (np.concatenate(x) for x in zip(*found))
                yield pd.DataFrame({"text_key": np.repeat(batch["text_key"].to_numpy(), [len(f[0]) for f in found]),
                                    "part": part.view(np.int64), "whole": whole.view(np.int64),
                                    "first": first.astype(np.int32), "strings": count.astype(np.int32)})

    return docs.select("text_key", "text").mapInPandas(
        find, "text_key long, part long, whole long, first int, strings int")


def _cut_out(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The bytes of stretches (part, whole, copy, text_key, first, strings)."""
    keys = stored(wanted.select("text_key").distinct(), "repeat-keys")
    lists = wanted.groupBy("text_key").agg(
        F.collect_list(F.struct("part", "whole", "copy", "first", "strings")).alias("wanted"))
    texts = docs.select("text_key", "text").join(broadcast_if_small(keys), "text_key", "left_semi")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, wanted in zip(batch["text"], batch["wanted"]):
                data = _bytes(text).tobytes()
                rows += [(w["part"], w["whole"], w["copy"], data[w["first"]:w["first"] + w["strings"] + LENGTH - 1])
                         for w in wanted]
            yield pd.DataFrame(rows, columns=["part", "whole", "copy", "bytes"])

    return texts.join(lists, "text_key").mapInPandas(cut, "part long, whole long, copy int, bytes binary")


def _spans(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of each run of consecutive numbers."""
    cuts = np.flatnonzero(np.diff(starts) != 1)
    return starts[np.append(0, cuts + 1)], starts[np.append(cuts, len(starts) - 1)]


def _match(rows: pd.DataFrame) -> pd.DataFrame:
    """Strings that occur twice among stretches, by a suffix array over all of them.

    Copies of a stretch have the same strings, so only the first one's are returned.
    """
    pieces = rows["bytes"].tolist()
    lengths = np.fromiter(map(len, pieces), np.int64, len(pieces)) + 1
    data = np.frombuffer(b"\xff".join(pieces) + b"\xff", np.uint8)  # a byte that UTF-8 never has
    ends = np.cumsum(lengths)
    room = np.repeat(ends - 1, lengths) - np.arange(len(data))
    found = repeated_starts(data, room, LENGTH)
    if not len(found):
        return pd.DataFrame({"part": [], "whole": [], "low": [], "high": []}, dtype="int64")
    low, high = _spans(found)
    piece = np.searchsorted(ends, low, "right")
    first = rows["copy"].to_numpy()[piece] == 0
    low, high, piece = low[first], high[first], piece[first]
    begin = (ends - lengths)[piece]
    return pd.DataFrame({"part": rows["part"].to_numpy()[piece], "whole": rows["whole"].to_numpy()[piece],
                         "low": low - begin, "high": high - begin})


def _runs(copies: DataFrame) -> DataFrame:
    """Stretches (part, whole, one, other) joined where the next one follows in both texts.

    Returns run (an id), text_key and first of either copy, strings, and the members.
    """
    path = ["text_key", "other_key", "shift"]
    follows = Window.partitionBy(*path).orderBy("first")
    before = F.lag(F.struct("first", "strings")).over(follows)
    begins = before.isNull() | (before["first"] + before["strings"] != F.col("first")) | (
        F.floor(before["first"] / RUN_BYTES) != F.floor(F.col("first") / RUN_BYTES))
    at = copies.select("part", "whole", "one.*", F.col("other.text_key").alias("other_key"),
                       (F.col("other.first") - F.col("one.first")).alias("shift"))
    return at.withColumn("begins", begins.cast("int")).withColumn("number", F.sum("begins").over(follows)).groupBy(
        *path, "number").agg(
        F.min("first").alias("start"), F.sum("strings").cast("int").alias("strings"),
        F.collect_list(F.struct("part", "whole", "first", "strings")).alias("members")).withColumn(
        "run", F.xxhash64(*path, "start"))


def _of_members(matches: DataFrame, runs: DataFrame) -> DataFrame:
    """Matches within runs as matches within the stretches they consist of."""
    members = runs.select(F.col("run").alias("whole"), "start", F.explode("members").alias("member"))
    offset = F.col("member.first") - F.col("start")
    return matches.join(members, "whole").select(
        "member.part", "member.whole", F.greatest(F.col("low") - offset, F.lit(0)).alias("low"),
        F.least(F.col("high") - offset, F.col("member.strings") - 1).alias("high")).where("low <= high")


def find_repeats(docs: DataFrame, most_of_a_part: int = MOST_OF_A_PART, part_length: int = PART) -> DataFrame:
    """(text_key, spans) for texts with repeated strings; spans are (low, high) string starts."""
    found = stored(_find_stretches(docs, part_length), "repeat-stretches")
    met = stored(found.groupBy("part").count().where("count > 1").select("part"), "repeat-parts")
    shared = stored(found.join(broadcast_if_small(met), "part"), "repeat-shared")
    place = F.struct("text_key", "first", "strings")
    distinct = stored(shared.groupBy("part", "whole").agg(
        F.count(F.lit(1)).alias("copies"), F.min(place).alias("one"), F.max(place).alias("other")), "repeat-distinct")
    mixed = stored(distinct.groupBy("part").count().where("count > 1"), "repeat-mixed")
    runs = stored(_runs(distinct.join(mixed, "part", "left_anti")), "repeat-runs")
    both = F.when(F.col("copies") > 1, F.array("one", "other")).otherwise(F.array("one"))
    differing = distinct.join(mixed, "part").select("part", "whole", "count", F.posexplode(both).alias("copy", "at")).select(
        "part", "whole", "count", "copy", "at.*")
    # Parts as long as a string hold one string each, so these are never too many.
    too_many = (F.col("count") > most_of_a_part) & F.lit(part_length < LENGTH)
    ends = F.array(F.struct("text_key", F.col("start").alias("first"), "strings"), F.struct(
        F.col("other_key").alias("text_key"), (F.col("start") + F.col("shift")).alias("first"), "strings"))
    pieces = stored(differing.where(~too_many).drop("count").unionByName(runs.select(
        F.col("run").alias("part"), F.col("run").alias("whole"), F.posexplode(ends).alias("copy", "at")).select(
        "part", "whole", "copy", "at.*")), "repeat-pieces")
    size = pieces.agg(F.sum(F.col("strings") + LENGTH)).first()[0] or 0
    bucket = F.pmod(F.xxhash64("part"), F.lit(size // ARRAY_BYTES + 1))
    # Documents repeated whole share their key: each stretch is needed once.
    cut = _cut_out(docs, pieces).withColumn("bucket", bucket).repartition("bucket").dropDuplicates(
        ["bucket", "part", "whole", "copy"])
    matches = stored(cut.groupBy("bucket").applyInPandas(
        lambda rows: _match(rows), "part long, whole long, low long, high long"), "repeat-matches")
    spans = matches.unionByName(_of_members(matches, runs))
    many = differing.where(too_many).drop("count")
    if not many.isEmpty():
        cut = _cut_out(docs, many).dropDuplicates(["part", "whole", "copy"])
        cut = stored(cut.withColumn("text_key", F.xxhash64("part", "whole", "copy")), "repeat-longer")
        longer = find_repeats(cut.select("text_key", F.col("bytes").alias("text")), most_of_a_part, min(LENGTH, part_length + PART))
        spans = spans.unionByName(cut.where("copy = 0").join(longer, "text_key").select(
            "part", "whole", F.explode("spans").alias("span")).select(
            "part", "whole", F.col("span.low").cast("long").alias("low"), F.col("span.high").cast("long").alias("high")))
    return shared.join(spans, ["part", "whole"]).groupBy("text_key").agg(F.collect_set(F.struct(
        (F.col("first") + F.col("low")).alias("low"), (F.col("first") + F.col("high")).alias("high"))).alias("spans"))


def remove_repeats(docs: DataFrame, most_of_a_part: int = MOST_OF_A_PART) -> DataFrame:
    """Every document without the bytes that a repeated string covers.

    Returns doc_id, n_bytes, removed (list of start, stop, in bytes) and kept
    (the remaining UTF-8 bytes). Null counts as empty; texts shorter than LENGTH
    stay whole. Repeated rows are occurrences of their own, so they go entirely.
    Matches never reach over two documents. Other columns are not read.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "text_key", F.xxhash64("doc_id", "text"))
    spans = stored(find_repeats(docs, most_of_a_part), "repeat-spans")

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch["text"], batch["spans"]):
                data, runs = _bytes(text).tobytes(), []
                for low, high in sorted((s["low"], s["high"]) for s in (spans if spans is not None else ())):
                    if runs and low <= runs[-1][1]:
                        runs[-1][1] = max(runs[-1][1], high + LENGTH)
                    else:
                        runs.append([low, high + LENGTH])
                edges = [0, *(x for run in runs for x in run), len(data)]
                rows.append((len(data), runs, b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))))
            out = pd.DataFrame(rows, columns=["n_bytes", "removed", "kept"])
            out.insert(0, "doc_id", batch["doc_id"].astype("Int64").to_numpy(dtype=object, na_value=None))
            yield out.astype({"doc_id": "Int64"})

    return docs.join(spans, "text_key", "left").select("doc_id", "text", "spans").mapInPandas(
        remove, "doc_id long, n_bytes long, removed array<array<long>>, kept binary")
