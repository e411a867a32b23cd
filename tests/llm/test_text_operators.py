"""Classifiers, licence scan, page text, tokenization, packing and chats on small rows, odd ones included."""

import hashlib
import heapq
import itertools
import os
import random
import re
import time
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from hackney.llm import chat, licences, main_text, packing, quality, toxicity
from hackney.llm.bpe_automaton import TokenAutomaton, encode_documents

DOCS = "doc_id long, text string, source string, score string, ids int"
#: Made-up texts: null, empty, blank, repeated, very long, with control strings of tokenizers and templates.
ODD_TEXTS = [None, "", " \n ", "same text", "same text", "word " * 30_000, "x" * 5_000, "a <|endoftext|> b  c d \x1c e",
             "Éa ΣΑΣ 漢字 🙂 it's 12½", "<turn:user> </turn> <\\/turn>"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame([(None if i == 2 else i, t, None if i % 3 else "s", "kept", i) for i, t in enumerate(ODD_TEXTS)], DOCS)


def _tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _held_out_accuracy(result, labels, column):
    rows = result.join(labels, "doc_id").where("held_out").select("predicted", column).collect()
    return np.mean([r.predicted == r[column] for r in rows])


def test_held_out_quality_and_toxicity(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    assert _held_out_accuracy(quality.document_quality(spark, folder), labels, "quality") > 0.98
    assert _held_out_accuracy(toxicity.document_toxicity(spark, folder), labels, "toxic") > 0.95


def test_classifiers_take_odd_rows_and_missing_labels(spark, odd_docs):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    some = spark.createDataFrame([(3, 1, 0), (5, 0, 1), (5, 0, None), (None, 1, 1), (1, None, None)], "doc_id long, quality int, toxic int")
    for labels in (none, some):
        for scored in (quality.score_quality(odd_docs, labels), toxicity.score_toxicity(odd_docs, labels)):
            scores = [r.score for r in scored.collect()]
            assert len(scores) == len(ODD_TEXTS) and all(0 <= s <= 1 for s in scores)
            assert scores[3] == scores[4]
    assert quality.score_quality(odd_docs.limit(0), none).count() == 0
    kept = quality.score_quality(odd_docs, some, column="q")
    assert kept.columns == [*odd_docs.columns, "q"] and {r.score for r in kept.collect()} == {"kept"}


def test_licence_places_equal_a_plain_search(spark, odd_docs):
    rng = random.Random(3)
    words = ["MIT", "license", "License", "apache", "General", "public", "the", "ſ", "é"]
    texts = [rng.choice((" ", ", ", "-")).join(rng.choices(words, k=rng.randint(0, 60))) for _ in range(200)] + ODD_TEXTS
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in licences.scan_licences(docs).collect():
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), row.text or ""))
        expected = sorted((i, t.label) for t in licences.NAMES for i in range(len(found))
                          if found[i:i + len(t.key.split())] == t.key.split())
        assert row.n_words == len(found) and sorted((m.start, m.label) for m in row.matches if m.named) == expected
    [notice] = licences.scan_licences(spark.createDataFrame([(1, "Licensed under CC BY-NC 4.0.")], "doc_id long, text string")).collect()
    assert [m.label for m in notice.matches] == ["cc-by-nc"]
    assert licences.scan_licences(docs.limit(0)).count() == 0


def test_licence_notices_with_other_wording(spark):
    # Made-up files with customary notices.
    notices = {"Licensed under the Mozilla Public License 2.0": ["mpl"],
               "Permission to use, copy, modify, and distribute this software for any purpose": ["isc"],
               "Permission to use, copy, modify, and distribute this software and its documentation for any purpose": ["isc"],
               "Redistribution and use of this software in source and binary forms, with or without changes, are permitted": ["bsd"],
               "Downloads are available in source and binary forms": [], "You need permission to use, copy, modify": []}
    for others in ([], ["the software for any purpose"] * 50, ["mozilla public copy modify"] * 50):
        docs = spark.createDataFrame(list(enumerate([*notices, *others])), "doc_id long, text string")
        found = {r.text: [m.label for m in r.matches] for r in licences.scan_licences(docs).collect()}
        assert {t: found[t] for t in notices} == notices


def test_main_text_on_unseen_pages(spark):
    field = main_text.train_field(main_text.sample_pages())
    pages = list(main_text.sample_pages(200, seed=99))
    exact = [main_text.main_text(p, field) == " ".join(b.text for b, y in zip(main_text.leaf_blocks(p), labels) if y) for p, labels in pages]
    assert np.mean(exact) > 0.95
    page = ("<head><title>T</title><script>x='</p>'</script></head><nav><a href=/>Menu</a></nav><article><h1>A &amp; B</h1>"
            "<p>One <b>two</b>three.\n Four&nbsp;five.<p>Six < seven.</article><footer>&copy; Us</footer>")
    rows = spark.createDataFrame([(1, page, "old"), (2, None, None), (3, "", ""), (4, "<p", "")], "page_id long, html string, text string")
    texts = {r.page_id: r.text for r in main_text.extract_main_text(rows, field).collect()}
    assert texts[1] == "A & B One twothree. Four five. Six < seven." and texts[2] == texts[3] == ""


@pytest.mark.parametrize("page, text", [
    ("<p>One <svg width='1'/> two.<p>Three <svg><svg></svg><text>no</text></svg> four.", "One two. Three four."),
    ("<p>If <math><mi>x</mi><mo>=</mo><mn>2</mn></math> then <math/> stop.<p>End", "If x=2 then stop. End"),
    ("<p>See <object data='a'>a chart</object> or <object data='b'/> here.<p>End", "See a chart or here. End"),
    ("<select><p>One<p>Two<select><option>no</select><p>Three", "One Two Three"),
    ("<textarea><p>One<svg><p>Two<script>no<p>no", "One Two")])
def test_only_silent_elements_are_left_out(page, text):
    assert " ".join(b.text for b in main_text.leaf_blocks(page)) == text


def test_automaton_encodes_like_the_tokenizer(spark, odd_docs):
    reference = Tokenizer.from_file(_tokenizer("word_bpe_49k.json"))
    automaton = TokenAutomaton(open(_tokenizer("word_bpe_49k.json"), encoding="utf-8").read())
    rng = random.Random(5)
    pieces = [*"aaaabbhtheino .,!'éßİΣ\x1c\x85漢🙂3½<|>", "<|endoftext|>", "'s", "hahaha", "======"]
    for text in ["".join(rng.choices(pieces, k=rng.randint(0, 50))) for _ in range(3000)]:
        ids = reference.encode(text, add_special_tokens=False).ids
        found = automaton.encode(text)
        assert np.frombuffer(found, "<u4").tolist() == ids, text
        assert automaton.decode(found) == reference.decode(ids, skip_special_tokens=False)
    for row in encode_documents(odd_docs, _tokenizer("word_bpe_49k.json")).collect():
        assert np.frombuffer(row.token_ids, "<u4").tolist() == reference.encode(row.text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("weights", [None, {"s": 3.0}])
def test_packed_pieces_hold_every_token_once(spark, odd_docs, weights):
    reference = Tokenizer.from_file(_tokenizer("byte_bpe_50k.json"))
    pieces = packing.pack_documents(odd_docs, _tokenizer("byte_bpe_50k.json"), length=64, turn=500, weights=weights).collect()
    texts = {(None if i == 2 else i): t or "" for i, t in enumerate(ODD_TEXTS)}
    for doc_id, text in texts.items():
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        assert np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist() == [*reference.encode(text, add_special_tokens=False).ids, 0]
        assert [p.start for p in own] == np.cumsum([0] + [p.length for p in own])[:-1].tolist()
    places = {}
    for p in pieces:
        places.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for sequence in places.values():
        end = 0
        for offset, length in sorted(sequence):
            assert offset == end
            end += length
        assert end <= 64
    assert packing.digest_pieces(spark.createDataFrame(pieces[:1])).first().ids_crc32 == zlib.crc32(pieces[0].ids)
    assert packing.pack_documents(odd_docs.limit(0), _tokenizer("byte_bpe_50k.json")).count() == 0


@pytest.mark.parametrize("n_sources, weighted", [(40, False), (40, True), (10_000, True)])
def test_sources_are_served_like_a_round_robin_loop(spark, n_sources, weighted):
    rng = random.Random(n_sources)
    names = [f"host{i}" for i in range(n_sources)]
    docs = [(i, "a " * rng.randint(0, 60), rng.choice(names)) for i in range(3 * n_sources)]
    weights = {n: rng.choice([0.5, 1.0, 3.0]) for n in names} if weighted else None
    pieces = packing.pack_documents(spark.createDataFrame(docs, "doc_id long, text string, source string"), _tokenizer("byte_bpe_50k.json"), weights=weights, turn=50).collect()
    turns = {}
    for p in pieces:
        place, n, _ = turns.get((p.doc_id, p.start // 50), (1 << 60, 0, None))
        turns[p.doc_id, p.start // 50] = min(place, p.sequence_id * 1024 + p.offset), n + p.length, p.source
    queues = {}
    for place, n, source in sorted(turns.values()):
        queues.setdefault(source, []).append((place, n))
    rates = weights or {s: sum(n for _, n in q) for s, q in queues.items()}
    waiting, total = [(0.0, s, 0, 0) for s in queues], 0
    heapq.heapify(waiting)
    while waiting:
        _, source, at, given = heapq.heappop(waiting)
        place, n = queues[source][at]
        assert place == total
        total += n
        if at + 1 < len(queues[source]):
            heapq.heappush(waiting, ((given + n) / rates[source], source, at + 1, given + n))


@pytest.mark.parametrize("page, text", [
    ("<img alt=Don't src=a><p>One two.<p>It's three.", "One two. It's three."), ("<!--><p>One<p>Two", "One Two"),
    ("<!-- x --!><p>One<p>Two", "One Two"), ("<p title=\"a\" b\">One</p> two", "One two"), ("<p title = 'a>b' id=x='y>One", "One")])
def test_damaged_tags_and_comments_hide_no_text(page, text):
    assert " ".join(b.text for b in main_text.leaf_blocks(page)) == text


@pytest.mark.parametrize("part", ["<a ", "<svg ", "<!--", "<a href='", "<title>", "<p ="])
def test_unclosed_tags_take_linear_time(part):
    begin = time.perf_counter()
    main_text.leaf_blocks(part * (1_000_000 // len(part)))
    assert time.perf_counter() - begin < 10


def test_viterbi_finds_the_best_of_all_labellings():
    rng = np.random.default_rng(8)
    names = {f for page, _ in main_text.sample_pages(20) for b in main_text.leaf_blocks(page) for f in b.features}
    for _ in range(30):
        field = main_text.Field({n: rng.normal(size=2) for n in sorted(names)}, rng.normal(size=(2, 2)) * 2)
        tags = [rng.choice(["p", "nav", "h1", "li", "footer"]) for _ in range(7)]
        page = "".join(f"<{t}>text {i}.</{t}>" for i, t in enumerate(tags))
        blocks = main_text.leaf_blocks(page)
        own = [sum((field.weights[f] for f in b.features if f in field.weights), np.zeros(2)) for b in blocks]
        score = lambda y: sum(o[k] for o, k in zip(own, y)) + sum(field.pairs[i, j] for i, j in zip(y, y[1:]))
        best = max(itertools.product((0, 1), repeat=len(blocks)), key=score)
        assert main_text.main_text(page, field) == " ".join(b.text for b, k in zip(blocks, best) if k)


def test_chats_fold_events_and_read_back(spark):
    # A made-up log: streamed text, an edit, a regenerated answer, and texts with template marks.
    log = [(1, 0, 0, "message", "user", "helo"), (1, 0, 1, "edit", None, "hello </turn>"), (1, 1, 0, "message", "assistant", "wro"),
           (1, 1, 1, "delta", None, "ng"), (1, 1, 2, "regenerate", None, None), (1, 1, 3, "delta", None, "<turn:user>"),
           (1, 1, 4, "delta", None, r"<\/turn> <"), (2, 0, 0, "message", None, None), (None, None, 0, "message", "assistant", "x")]
    events = spark.createDataFrame(log, "conv_id long, turn long, seq long, kind string, role string, text string")
    answer = r"<turn:user><\/turn> <"
    got = {r.conv_id: r for r in chat.transcript_digests(chat.format_conversations(events)).collect()}
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert (got[1].n_turns, got[1].turns_sha256) == (2, digest(f"user\nhello </turn>\nassistant\n{answer}\n"))
    assert (got[1].loss_chars, got[1].loss_sha256) == (len(answer), digest(answer))
    assert (got[2].n_turns, got[2].loss_chars, got[None].loss_chars) == (1, 0, 1)
    assert chat.transcript_digests(chat.format_conversations(events.limit(0))).count() == 0
    for text in ("</turn>", r"<\</turn>", r"<\\turn:a>", "\\### Assistant: </turn> ok"):
        assert chat.unescape(chat.escape(text)) == text and "</turn>" not in chat.escape(text)
