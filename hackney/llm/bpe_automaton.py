"""Byte-pair encoding and decoding with a deterministic tokenization automaton.

The automaton reads tokens.  Its state is the token read last, and it accepts
exactly those token sequences that byte-pair encoding produces.  It starts with
one arc for every pair of single symbols.  Each merge of ``u`` and ``v`` into
``n`` then applies one gadget, in merge order:

- state ``n`` gets the arcs that state ``v`` has now;
- state ``u`` loses its arc ``v``;
- every state gets an arc ``n`` if it has an arc ``u`` now.

Copied arcs aren't stored.  A state or label remembers what it was copied from
and when, and an arc is looked up along these references and kept in a
transition table once found.  Since a word has one accepted path, each of its
prefixes has one too, and a word is encoded from left to right without
replaying merges.  Decoding emits the label of each arc.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F

from hackney.llm.textbytes import text_slices
from hackney.sources.tables import read_table

_NEVER = 1 << 60
_KEPT = 600_000
_CONTROLS = re.compile("[\x1c-\x1f]")
#: White space as the tokenizer's patterns understand it.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    moved = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(moved)) for b in range(256)]


class _Remembered(dict):
    """Results of a function by argument, computed when first asked for."""

    def __init__(self, compute) -> None:
        super().__init__()
        self.compute = compute

    def __missing__(self, key):
        self[key] = value = self.compute(key)
        return value


class TokenAutomaton:
    """The automaton of one vocabulary of a lower-casing tokenizer with word ends.

    ``definition`` is the text of a tokenizer JSON file.
    """

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        model = spec["model"]
        self.vocab: dict[str, int] = model["vocab"]
        self.suffix: str = model.get("end_of_word_suffix") or ""
        self.labels = {i: t for t, i in self.vocab.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.labels |= {i: t for t, i in self.special.items()}
        self.made: dict[int, tuple[int, int, int]] = {}
        self.lost: dict[tuple[int, int], int] = {}
        for time, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            u, v, n = self.vocab[left], self.vocab[right], self.vocab[left + right]
            if n in self.made:
                raise ValueError(f"two merges make the token {left + right!r}")
            self.made[n] = (time, u, v)
            self.lost[u, v] = time
        self.table: dict[tuple[int, int], bool] = {}
        self.trie = self._arc_trie()
        self.words = _Remembered(self.encode_word)
        self.chunks = _Remembered(self._encode_chunk)
        split = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.find_words = regex.compile(split.replace(r"\s", _SPACE)).findall
        self.find_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def _arc_trie(self) -> dict[int, tuple[int, int | None, int | None]]:
        """From 256 * node + byte to the next node's base, and the tokens that end there within and at the end of a word."""
        byte_of = {c: b for b, c in enumerate(byte_symbols())}
        trie: dict[int, tuple[int, int | None, int | None]] = {}
        for label, token in self.vocab.items():
            if label in self.special:
                continue
            ending = bool(self.suffix) and label.endswith(self.suffix)
            path = [byte_of[c] for c in (label.removesuffix(self.suffix) if ending else label)]
            node = 0
            for depth, byte in enumerate(path, 1):
                following, inner, final = trie.get(node + byte) or (256 * (len(trie) + 1), None, None)
                if depth == len(path):
                    inner, final = (inner, token) if ending else (token, final if self.suffix else token)
                trie[node + byte] = following, inner, final
                node = following
        return trie

    def follows(self, state: int, label: int) -> bool:
        """Whether the automaton has an arc ``label`` from ``state``."""
        key = (state, label)
        if (known := self.table.get(key)) is None:
            known = self.table[key] = self._resolve(state, label)
        return known

    def _resolve(self, state: int, label: int) -> bool:
        before = _NEVER
        while True:
            if self.lost.get((state, label), _NEVER) < before:
                return False
            state_made, label_made = self.made.get(state), self.made.get(label)
            if state_made and (not label_made or state_made[0] > label_made[0]):
                before, _, state = state_made
            elif label_made:
                before, label = label_made[0] + 1, label_made[1]
            else:
                return True

    def encode_word(self, word: str) -> list[int]:
        """Token ids of one pre-split word.

        Follows the longest arc first and steps back from a place where no arc
        leads on.  A place is reached in one state only, so it is never tried
        again.
        """
        data, step, table = word.encode("utf-8", "surrogatepass"), self.trie.get, self.table
        length, at, ids, waiting, dead = len(data), 0, [], [], set()
        last = length - 1
        while at < length:
            arcs, node = [], 0
            for place in range(at, length):
                reached = step(node + data[place])
                if reached is None:
                    break
                node, inner, ending = reached
                token = inner if place < last else ending
                if token is not None:
                    arcs.append((place + 1, token))
            while True:
                while arcs:
                    end, token = arcs.pop()
                    if end in dead:
                        continue
                    if not ids or table.get((ids[-1], token)) or self.follows(ids[-1], token):
                        break
                else:
                    dead.add(at)
                    ids.pop()
                    at, arcs = waiting.pop()
                    continue
                break
            ids.append(token)
            waiting.append((at, arcs))
            at = end
        return ids

    def _encode_chunk(self, chunk: str) -> bytes:
        ids = [i for word in self.find_words(chunk) for i in self.words[word]]
        return np.array(ids, dtype="<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Token ids of a text as little-endian unsigned 32-bit integers."""
        parts = self.find_special.split(text) if self.find_special and "<" in text else [text]
        out = []
        for part in parts:
            if part in self.special:
                out.append(self.special[part].to_bytes(4, "little"))
                continue
            lower = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            # No word holds white space.  Four control characters split strings in Python but aren't white space here.
            chunks = [lower] if _CONTROLS.search(lower) else lower.split()
            if len(self.chunks) > _KEPT:
                self.chunks.clear()
                self.words.clear()
            out.extend(map(self.chunks.__getitem__, chunks))
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The labels of the arcs that the ids name, separated by spaces."""
        return " ".join(map(self.labels.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=1)
def load_automaton(definition: str) -> TokenAutomaton:
    """The automaton of a definition; a worker process keeps it, with the words it knows, for later tasks."""
    return TokenAutomaton(definition)


def encode_documents(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Add ``token_ids`` (little-endian unsigned 32-bit) and ``decoded`` to every row of ``docs``.

    ``tokenizer_json`` is the path of the tokenizer's definition, which is read
    once and sent to the tasks.  Null and empty texts have no ids and decode to
    an empty string.  Columns of ``docs`` with these two names are replaced.
    """
    docs = docs.drop("token_ids", "decoded")
    with open(tokenizer_json, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = load_automaton(definition.value)
        for batch in batches:
            for a, b in text_slices(batch["text"]):
                rows = batch.slice(a, b - a)
                ids = [automaton.encode(t or "") for t in rows["text"].to_pylist()]
                added = [pa.array(ids, pa.binary()), pa.array(map(automaton.decode, ids), pa.string())]
                yield pa.RecordBatch.from_arrays([*rows.columns, *added], names=[*rows.schema.names, "token_ids", "decoded"])

    columns = [*docs.dtypes, ("token_ids", "binary"), ("decoded", "string")]
    return docs.mapInArrow(run, ", ".join(f"`{n.replace('`', '``')}` {t}" for n, t in columns))


def tokenized_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return encode_documents(docs, os.path.join(folder, "word_bpe_49k.json")).select(
        "doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
