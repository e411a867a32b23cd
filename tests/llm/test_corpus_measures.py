"""Token alignment, language identification and source divergence against plain calculations on small rows."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hackney.llm import language, source_divergence, token_alignment

DOCS = "doc_id long, text string, lang string, source string, block string, term string"
#: Made-up texts: null, empty, blank, repeated, very long, with control strings of tokenizers and characters that one of them changes.
ODD_TEXTS = [None, "", " ", "\n", "same text", "same text", "word " * 20_000, "x" * 3_000, "a <|endoftext|> b  c </s> <0x41> e ",
             "Éa ΣΑΣ 漢字 🙂 it's 12½", "one ▁ two", "tab\tand\xa0 blank", " led by a blank", "3 + 4 = 7"]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(5)
    words = ["The", "house", "of", "élan", "straße", "x1y", "don't", "...", "über", "ab-cd", "\n", "Naïve"]
    texts = ODD_TEXTS + [" ".join(rng.choices(words, k=rng.randint(1, 40))) for _ in range(150)]
    rows = [(None if i == 4 else i, t, rng.choice(["en", "de", None]), rng.choice(["a", "b", "é", "", None]), "kept", "kept") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def _links(a, b, a_bytes, b_bytes):
    """Links and groups of two token sequences over the same bytes, one byte at a time."""
    a_at = [i for i, t in enumerate(a) for _ in a_bytes[t]]
    b_at = [j for j, t in enumerate(b) for _ in b_bytes[t]]
    links = [(a[i], b[j]) for i, j in sorted(set(zip(a_at, b_at)))]
    groups, begin = [], (0, 0)
    for n in range(1, len(a_at) + 1):
        if n == len(a_at) or (a_at[n] > a_at[n - 1] and b_at[n] > b_at[n - 1]):
            end = a_at[n - 1] + 1, b_at[n - 1] + 1
            groups.append(",".join(map(str, a[begin[0]:end[0]])) + "|" + ",".join(map(str, b[begin[1]:end[1]])))
            begin = end
    return links, ";".join(groups)


def test_token_alignment_equals_a_plain_alignment(spark, docs):
    folder = os.environ["TOKENIZER_DIR"]
    json_path, model_path = (os.path.join(folder, n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    bytewise, pieces = Tokenizer.from_file(json_path), SentencePieceProcessor(model_file=model_path)
    bytewise.encode_special_tokens = True
    decoder = {c: b for b, c in enumerate(token_alignment.byte_symbols())}
    a_bytes = {i: bytes(decoder.get(c, 0) for c in t) for t, i in bytewise.get_vocab().items()}
    b_bytes = {i: bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()
               for i in range(pieces.get_piece_size()) for p in [pieces.id_to_piece(i)]}
    aligned, counts = [], Counter()
    for row in docs.collect():
        a, b = bytewise.encode(f" {row.text}", add_special_tokens=False).ids, pieces.encode(row.text or "")
        if row.text and b"".join(map(b_bytes.get, b)) == f" {row.text}".encode():
            links, groups = _links(a, b, a_bytes, b_bytes)
        else:
            a, b, links, groups = [], [], [], ""
        counts.update(links)
        aligned.append((row.doc_id, len(a), len(b), links, groups))
    most = defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    expected = [(str(i), a, b, groups.count("|") if a else 0, len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links), groups)
                for i, a, b, links, groups in aligned]
    found = token_alignment.align_documents(docs, json_path, model_path)
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    assert sorted((str(r[0]), *r[1:]) for r in found.collect()) == sorted(expected)
    assert token_alignment.align_documents(docs.limit(0), json_path, model_path).count() == 0


def _divergence(rows, min_docs):
    counts, held = defaultdict(Counter), defaultdict(Counter)
    for r in rows:
        terms = re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), r.text or ""))
        counts[r.lang or "", r.source or ""].update(terms)
        held[r.lang or ""].update(set(terms))
    for lang, docs_with in held.items():
        kept = [t for t, n in docs_with.items() if n >= min_docs]
        sources = {s: c for (g, s), c in counts.items() if g == lang}
        share = lambda c: [1 + 10**9 * (c[t] + 2) // (sum(c[k] for k in kept) + 2 * len(kept)) for t in kept]
        p, q = {s: share(c) for s, c in sources.items()}, share(sum(sources.values(), Counter()))
        gap = lambda x, y: (x - y) ** 2 // (x + y)
        for s in sources:
            others = sorted((-sum(map(gap, p[s], p[o])), o.encode()) for o in sources if o != s)
            typical = sorted((-gap(x, y), t.encode()) for t, x, y in zip(kept, p[s], q) if sources[s][t] and x > y)[:10]
            for part, items in (("pair", others), ("term", typical)):
                yield from ((lang, s, part, item.decode(), -v, n) for n, (v, item) in enumerate(items, 1))


@pytest.mark.parametrize("bundle, block", [(32, 8192), (2, 3)])
def test_source_divergence_equals_a_plain_calculation(spark, docs, monkeypatch, bundle, block):
    monkeypatch.setattr(source_divergence, "_BUNDLE", bundle)
    monkeypatch.setattr(source_divergence, "_BLOCK_TERMS", block)
    for min_docs in (10, 1000):
        found = source_divergence.source_divergence(docs, min_docs)
        assert sorted(map(tuple, found.collect())) == sorted(_divergence(docs.collect(), min_docs))
    assert source_divergence.source_divergence(docs.limit(0)).count() == 0


def test_shares_stay_exact_beyond_64_bits():
    counts, total, terms = np.array([0, 7, 3 * 10**14]), 9 * 10**14, 10**6
    assert source_divergence.shares(counts, total, terms).tolist() == [1 + 10**9 * (int(c) + 2) // (total + 2 * terms) for c in counts]


def test_held_out_languages(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    known = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = language.document_languages(spark, folder).where("held_out").join(known, "doc_id").collect()
    assert np.mean([r.lang_pred == r.lang for r in rows]) > 0.99
    reliable = [r for r in rows if r.reliable]
    assert len(reliable) > 0.9 * len(rows) and np.mean([r.lang_pred == r.lang for r in reliable]) > 0.99


def test_languages_of_odd_rows(spark, docs):
    model = language.train_language_model(docs)
    found = language.identify_languages(docs.withColumn("score", docs.source), model)
    assert found.columns == [*docs.columns, "lang_pred", "score", "reliable"]
    for row in found.collect():
        if any(c.isalpha() for c in row.text or ""):
            assert row.lang_pred in ("en", "de") and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.reliable) == ("und", 0, False)
    nothing = language.train_language_model(docs.limit(0))
    assert {r.lang_pred for r in language.identify_languages(docs, nothing).collect()} == {"und"}
    assert language.identify_languages(docs.limit(0), model).count() == 0


def test_mean_embeddings_equal_a_plain_average(monkeypatch):
    rng = np.random.default_rng(1)
    table = rng.normal(size=(language._ROWS, 3))
    texts = ["Ab, cd ÉF", "", None, "zz " * 50, "12"]
    whole = language.mean_embeddings(texts, table)
    monkeypatch.setattr(language, "_BLOCK", 7)
    cut = language.mean_embeddings(texts, table)
    assert np.allclose(whole[0], cut[0]) and (whole[1] == cut[1]).all()
    for text, mean, count in zip(texts, *whole):
        rows, share = language._histogram(text)
        assert np.allclose(share @ table[rows] if len(rows) else 0, mean, atol=1e-6) and (count > 0) == (len(rows) > 0)
