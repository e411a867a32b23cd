"""Alignment of two tokenizers' tokens over a corpus.

Each different text is tokenized and aligned once, however many documents hold
it: documents are shuffled by their full text, and a text's pair counts are
weighted by its number of copies.  The measures are then joined to the doc_ids.

The tokens of both tokenizers cover the same bytes.  Merging their ends gives
segments that lie in one token of each, so every segment is one link of two
overlapping tokens, and an end that both share closes a group.

Texts are aligned in blocks of bounded size.  A block lists its different pairs,
and its texts refer to that list.  So the corpus-wide counts come back to a text
through its block, with one row per block and pair instead of one per link.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from hackney.llm.bpe_automaton import byte_symbols
from hackney.llm.textbytes import text_slices
from hackney.session import new_output_dir
from hackney.sources.tables import read_table

BLOCK_BYTES = 1 << 22
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPACE = r"[\t-\r\x{85}\p{Z}]"
#: White space next to a blank or at an end of the text: tokens may then span the blank.
_LOOSE_BLANK = f"^{_SPACE}|{_SPACE}$|{_SPACE} | {_SPACE}"
_ALIGNED = ("block long, text_key binary, n_a long, n_b long, n_groups long, n_links long, groups string, links binary, "
            "place int, a int, b int, weight long")


class TokenPair:
    """Both tokenizers, and the bytes of their tokens."""

    def __init__(self, definition: str, model: bytes) -> None:
        spec = json.loads(definition)
        byte_of = {c: b for b, c in enumerate(byte_symbols())}
        special = {t["content"] for t in spec["added_tokens"]}
        ranks = {bytes(map(byte_of.__getitem__, t)): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.bytewise = tiktoken.Encoding("bytewise", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        self.b_bytes = [bytes([int(n[3:5], 16)]) if self.pieces.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
        self.a_length = np.zeros(max(ranks.values()) + 1, np.int64)
        self.a_length[list(ranks.values())] = list(map(len, ranks))
        self.b_length = np.array(list(map(len, self.b_bytes)), np.int64)
        #: Without a piece that holds an inner blank, words are tokenized apart.
        self.apart = not any("▁" in n.lstrip("▁") for n in names)
        numbers = [str(i) for i in range(max(len(self.a_length), len(names)))]
        self.rendered = pa.array([n + mark for mark in ",|;" for n in numbers], pa.large_string())

    def align(self, parts: list[str]) -> "Alignment":
        """Groups and links of ``parts``, each with a blank before it."""
        whole = [" " + p for p in parts]
        a, b = list(map(self.bytewise.encode_ordinary, whole)), self.pieces.encode(parts, num_threads=1)
        good = np.array([b"".join(map(self.b_bytes.__getitem__, y)) == w.encode() for w, y in zip(whole, b)], bool)
        n_a, n_b = np.array(list(map(len, a)), np.int64) * good, np.array(list(map(len, b)), np.int64) * good
        a = np.fromiter(chain.from_iterable(x for x, g in zip(a, good) if g), np.int64, n_a.sum())
        b = np.fromiter(chain.from_iterable(y for y, g in zip(b, good) if g), np.int64, n_b.sum())
        return Alignment(self, good, n_a, n_b, a, b)


class Alignment:
    """Aligned parts: counts per part, link pairs and rendered groups with the first of each part."""

    def __init__(self, tokens: TokenPair, good: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
        a_ends, b_ends = np.cumsum(tokens.a_length[a]), np.cumsum(tokens.b_length[b])
        segments, shared = np.union1d(a_ends, b_ends), np.intersect1d(a_ends, b_ends, assume_unique=True)
        ends = np.concatenate([[0], a_ends])[np.cumsum(n_a)]
        self.good, self.n_a, self.n_b = good, n_a, n_b
        self.links = a[np.searchsorted(a_ends, segments)] << 32 | b[np.searchsorted(b_ends, segments)]
        self.first_link = np.concatenate([[0], np.searchsorted(segments, ends, "right")])
        self.n_groups = np.diff(np.searchsorted(shared, ends, "right"), prepend=0)

        # A group's A ids, then its B ids; the last of each kind has another mark.
        group = np.concatenate([np.searchsorted(shared, a_ends), np.searchsorted(shared, b_ends)])
        last = np.concatenate([np.isin(a_ends, shared, assume_unique=True) * 1, np.isin(b_ends, shared, assume_unique=True) * 2])
        order = np.argsort(group, kind="stable")
        text = tokens.rendered.take(pa.array((np.concatenate([a, b]) + last * (len(tokens.rendered) // 3))[order]))
        places = np.frombuffer(text.buffers()[1], np.int64)[:len(text) + 1] if len(text) else np.zeros(1, np.int64)
        self.groups = pa.LargeStringArray.from_buffers(len(good), pa.py_buffer(places[np.concatenate([[0], np.cumsum(n_a + n_b)])]), text.buffers()[2])


@lru_cache(maxsize=1)
def load_tokens(definition: str, model: bytes) -> TokenPair:
    return TokenPair(definition, model)


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of the stretches that begin at ``first``; the last entry is the end."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[first])


def _spread(first: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Positions of all entries of the chosen stretches, one stretch after another."""
    n = np.diff(first)[chosen]
    return np.arange(n.sum()) + np.repeat(first[chosen] - (np.cumsum(n) - n), n)


def align_block(tokens: TokenPair, texts: pa.Array, copies: np.ndarray) -> tuple[dict[str, pa.Array], dict[str, pa.Array]]:
    """Columns of the block's texts, and of its list of different pairs."""
    loose = pc.match_substring_regex(texts, _LOOSE_BLANK).to_numpy(zero_copy_only=False) | (not tokens.apart)
    words = pc.split_pattern(pc.if_else(pa.array(loose), "", texts), " ")
    first = np.concatenate([[0], np.cumsum(pc.list_value_length(words).to_numpy())])
    known = words.flatten().dictionary_encode()
    part = known.indices.to_numpy().astype(np.int64)
    parts = known.dictionary.to_pylist()
    part[first[:-1][loose]] = len(parts) + np.arange(loose.sum())
    found = tokens.align(parts + texts.filter(pa.array(loose)).to_pylist())

    whole = _sums(~found.good[part], first) == 0
    kept = np.repeat(whole, np.diff(first))
    count = lambda values: pa.array(_sums(values[part] * kept, first), pa.int64())
    rendered = found.groups.take(pa.array(part))
    place = np.frombuffer(rendered.buffers()[1], np.int64)[first]
    raw = memoryview(rendered.buffers()[2] or b"")
    groups = [str(raw[i:j - 1], "ascii") if w else "" for i, j, w in zip(place[:-1], place[1:], whole)]

    pairs, pair_of_link = np.unique(found.links, return_inverse=True)
    used = part[kept]
    text_of = np.repeat(np.arange(len(texts)), np.diff(first))[kept]
    text_pair = np.repeat(text_of, np.diff(found.first_link)[used]) * max(len(pairs), 1) + pair_of_link[_spread(found.first_link, used)]
    text_pair, times = np.unique(text_pair, return_counts=True)
    text_of, pair = np.divmod(text_pair, max(len(pairs), 1))
    cuts = np.searchsorted(text_of, np.arange(len(texts) + 1))
    weight = np.zeros(len(pairs), np.int64)
    np.add.at(weight, pair, times * copies[text_of])
    links = [_packed(pair[i:j], times[i:j]) for i, j in zip(cuts[:-1], cuts[1:])]
    seen = np.flatnonzero(weight)
    return ({"n_a": count(found.n_a), "n_b": count(found.n_b), "n_groups": count(found.n_groups), "n_links": count(np.diff(found.first_link)),
             "groups": pa.array(groups, pa.string()), "links": pa.array(links, pa.binary())},
            {"place": pa.array(seen, pa.int32()), "a": pa.array(pairs[seen] >> 32, pa.int32()),
             "b": pa.array(pairs[seen] & 0xFFFFFFFF, pa.int32()), "weight": pa.array(weight[seen], pa.int64())})


def _packed(pair: np.ndarray, times: np.ndarray) -> bytes:
    """Ascending places in the block's list as steps, then how often each occurs; its length comes first."""
    data = np.concatenate([np.diff(pair, prepend=0), times]).astype("<u4").tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def _unpacked(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    size = int.from_bytes(data[:8], "little")
    steps, times = np.frombuffer(pa.decompress(data[8:], size, "zstd"), "<u4").astype(np.int64).reshape(2, -1)
    return np.cumsum(steps), times


def align_documents(docs: DataFrame, tokenizer_json: str, piece_model: str, groups: Column | None = None) -> DataFrame:
    """Token groups, links and pair measures of every row of ``docs`` (doc_id, text).

    ``tokenizer_json`` is a byte-level tokenizer (A) and ``piece_model`` a model
    of pieces (B) that puts a blank before a text; A gets the same blank.  Strings
    of special tokens are plain text.

    Returns doc_id, n_a and n_b (tokens), n_groups, n_links, n_best (links whose
    pair is the most frequent one of its B token in all documents, ties included),
    count_sum (the links' pair counts) and ``groups``: the ids as
    ``a1,a2|b1;a3|b2,b3``, or what the given expression makes of that column.

    Null and empty texts, and texts that B changes, have no tokens: their numbers
    are 0 and their groups empty.  Repeated rows are returned and counted each.
    """
    spark = docs.sparkSession
    with open(tokenizer_json, encoding="utf-8") as f, open(piece_model, "rb") as g:
        files = spark.sparkContext.broadcast((f.read(), g.read()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, block = load_tokens(*files.value), TaskContext.get().partitionId() << 32
        schema = pa.schema([("block", pa.int64()), ("text_key", pa.binary()), *[(n, pa.int64()) for n in ("n_a", "n_b", "n_groups", "n_links")],
                            ("groups", pa.string()), ("links", pa.binary()), ("place", pa.int32()), ("a", pa.int32()), ("b", pa.int32()), ("weight", pa.int64())])
        for batch in batches:
            for i, j in text_slices(batch["text"], BLOCK_BYTES):
                rows = batch.slice(i, j - i)
                texts, pairs = align_block(tokens, rows["text"], rows["copies"].to_numpy())
                for columns in (texts | {"text_key": rows["text_key"]}, pairs):
                    n = len(next(iter(columns.values())))
                    columns["block"] = pa.array(np.full(n, block))
                    yield pa.RecordBatch.from_arrays([columns.get(f.name, pa.nulls(n, f.type)) for f in schema], schema=schema)
                block += 1

    texts = (docs.where("text <> ''").groupBy("text").agg(F.count("*").alias("copies"))
             .select("text", "copies", F.unhex(F.sha2("text", 256)).alias("text_key")))
    folder = new_output_dir(spark, "token-alignment")
    (texts.mapInArrow(align, _ALIGNED).withColumn("groups", F.col("groups") if groups is None else groups)
     .write.option("compression", "zstd").parquet(folder))
    aligned = spark.read.parquet(folder)

    pairs = aligned.where("place IS NOT NULL").select("block", "place", "a", "b", "weight")
    counts = pairs.groupBy("a", "b").agg(F.sum("weight").alias("count"))
    counts = counts.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("b")))
    listed = pairs.join(counts, ["a", "b"]).select(F.col("block").alias("pair_block"), "place", "count", "best")

    def measure(texts: pa.Table, listed: pa.Table) -> pa.Table:
        place = listed["place"].to_numpy()
        count, best = np.zeros((2, place.max(initial=0) + 1), np.int64)
        count[place], best[place] = listed["count"].to_numpy(), listed["best"].to_numpy()
        found = [(int(best[p] @ t), int(count[p] @ t)) for p, t in (_unpacked(x.as_py()) for x in texts["links"])]
        return pa.table({"text_key": texts["text_key"], "n_best": pa.array([x for x, _ in found], pa.int64()),
                         "count_sum": pa.array([x for _, x in found], pa.int64())})

    measured = (aligned.where("n_a > 0").select("block", "text_key", "links").groupBy("block")
                .cogroup(listed.groupBy("pair_block")).applyInArrow(measure, "text_key binary, n_best long, count_sum long"))
    results = aligned.where("n_a > 0").select("text_key", "n_a", "n_b", "n_groups", "n_links", "groups").join(measured, "text_key")
    numbers = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    return (docs.select(F.col("doc_id").cast("long"), F.unhex(F.sha2("text", 256)).alias("text_key")).join(results, "text_key", "left")
            .select("doc_id", *[F.coalesce(n, F.lit(0)).alias(n) for n in numbers], F.coalesce("groups", F.lit("")).alias("groups")))


def aligned_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Alignment measures of all documents, with a digest of their token groups."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return align_documents(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"),
                           F.sha2("groups", 256)).withColumnRenamed("groups", "groups_sha256")
