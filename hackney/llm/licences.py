"""Licence scan with a positional index of rare words, in Spark SQL functions only.

Each template is the wording of a licence notice with a mandatory key phrase.
The index holds the two rarest words of every key phrase, by their inverse
document frequency in the scanned files, with their positions in the template.
A file's places of these words, less the template position, say where a template
could begin.  Beginnings that both words agree on are kept, and the key phrase is
verified there word for word.  The notice's other words are sought around it in
their order, so a missing or added word costs no more than itself.  Whether a
file matches depends on its own words alone; the frequencies only weigh the score.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from hackney.sources.tables import read_table

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Share of a notice's words that must be found, and the words that may be added on each side of its key phrase.
_LEAST_COVERAGE, _ADDED = 0.5, 6


class Template(NamedTuple):
    """A notice's words and its key phrase.

    ``always`` marks the names that count as such, and ``alone`` accepts a
    notice's phrase whatever stands around it, since no other licence has it.
    """

    label: str
    notice: str
    key: str
    always: bool = False
    alone: bool = False


#: Phrases that name a licence by themselves.
NAMES = (
    Template("mit", "mit license", "mit license", True),
    Template("apache", "apache license", "apache license", True),
    Template("gpl", "general public license", "general public license", True),
)
#: Customary wording of licence notices.
NOTICES = (
    Template("agpl", "gnu affero general public license", "affero general public license", alone=True),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
             "source and binary forms"),
    Template("cc-by-nc", "licensed under cc by nc", "cc by nc", alone=True),
    Template("cc-by-sa", "licensed under cc by sa", "cc by sa", alone=True),
    Template("epl", "eclipse public license", "eclipse public license", alone=True),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose",
             "permission to use copy modify"),
    Template("lgpl", "gnu lesser general public license", "lesser general public license", alone=True),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
             "permission is hereby granted free of charge"),
    Template("mpl", "subject to the terms of the mozilla public license", "mozilla public license", alone=True),
    Template("unlicense", "this is free and unencumbered software released into the public domain",
             "free and unencumbered software"),
)


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), _SEPARATORS), "")


def _strings(values) -> Column:
    return F.array(*[F.lit(v) for v in values])


def _in_order(text: Column, wanted: list[str], weight: dict[str, float]) -> Column:
    """Weight of the heaviest common subsequence of ``text`` and the wanted words."""
    if not wanted:
        return F.lit(0.0)
    terms = F.array(*[F.struct(F.lit(w).alias("word"), F.lit(float(weight[w])).alias("weight")) for w in wanted])

    def add(best: Column, term: Column) -> Column:
        """``best`` holds the weight found in each beginning of the text; a term counts at its last place there."""
        back = lambda n: F.nullif(F.array_position(F.reverse(F.slice(text, 1, n)), term["word"]), F.lit(0)).cast("int")
        return F.transform(best, lambda b, n: F.greatest(b, F.get(best, n - back(n)) + term["weight"]))

    return F.aggregate(terms, F.array_repeat(F.lit(0.0), F.size(text) + 1), add, F.array_max)


def licence_word_idf(files: DataFrame, templates: tuple[Template, ...]) -> dict[str, float]:
    """Inverse document frequency of each template word; as many values as the templates have words."""
    wanted = sorted({w for t in templates for w in t.notice.split()})
    found = files.select(F.explode(F.array_intersect(_words(F.col("text")), _strings(wanted))).alias("word"))
    counts = {r["word"]: r["count"] for r in found.groupBy("word").count().collect()}
    total = files.count()
    return {w: math.log((total + 1) / (counts.get(w, 0) + 1)) + 1 for w in wanted}


def scan_licences(files: DataFrame, templates: tuple[Template, ...] = NAMES + NOTICES) -> DataFrame:
    """Every row of ``files`` with its word count and licence matches in its whole ``text``.

    Adds ``n_words`` and ``matches``, an array of (label, named, start, score):
    ``start`` is the key phrase's first word, counted from 0, ``named`` says
    that it is one of ``NAMES``, and ``score`` is the IDF-weighted share of the
    notice found around it.  Null and empty texts have no words
    and no matches.  Columns of these two names are replaced.
    """
    idf = licence_word_idf(files, templates)
    rare = {t: sorted(set(t.key.split()), key=lambda w: (-idf[w], w))[:2] for t in templates}
    anchors = sorted({w for words in rare.values() for w in words})
    words, hits = F.col("__words"), F.col("__hits")
    none = F.array().cast("array<struct<word:string,at:int>>")
    places = F.filter(F.transform(words, lambda w, i: F.struct(F.when(w.isin(anchors), w).alias("word"), i.alias("at"))),
                      lambda h: h["word"].isNotNull())

    def matches(t: Template) -> Column:
        key, notice = t.key.split(), t.notice.split()
        shift = next(i for i in range(len(notice)) if notice[i:i + len(key)] == key)

        def starts(word: str) -> Column:
            at = [i for i, w in enumerate(key) if w == word]
            own = F.transform(F.filter(hits, lambda h: h["word"] == word), lambda h: h["at"])
            return F.flatten(F.transform(own, lambda x: F.array(*[x - F.lit(i) for i in at])))

        begin = starts(rare[t][0])
        for word in rare[t][1:]:
            begin = F.array_intersect(begin, starts(word))
        begin = F.filter(begin, lambda s: (s >= 0) & (F.slice(words, F.greatest(s, F.lit(0)) + 1, len(key)) == _strings(key)))
        ahead, after = notice[:shift], notice[shift + len(key):]

        def share(s: Column, weight: dict[str, float]) -> Column:
            first = F.greatest(s - (shift + _ADDED), F.lit(0))
            found = (F.lit(float(sum(weight[w] for w in key))) + _in_order(F.slice(words, first + 1, s - first), ahead, weight)
                     + _in_order(F.slice(words, s + len(key) + 1, len(after) + _ADDED), after, weight))
            return F.least(found / sum(weight[w] for w in notice), F.lit(1.0))

        if not (t.always or t.alone):
            begin = F.filter(begin, lambda s: share(s, dict.fromkeys(notice, 1.0)) >= _LEAST_COVERAGE)
        return F.transform(begin, lambda s: F.struct(F.lit(t.label).alias("label"), F.lit(t.always).alias("named"),
                                                     s.alias("start"), share(s, idf).alias("score")))

    found = F.concat(*[matches(t) for t in templates])
    empty = F.array().cast("array<struct<label:string,named:boolean,start:int,score:double>>")
    return (files.drop("n_words", "matches").withColumn("__words", _words(F.col("text")))
            .withColumn("__hits", F.when(F.arrays_overlap(words, _strings(anchors)), places).otherwise(none))
            .withColumn("n_words", F.size(words).cast("long"))
            .withColumn("matches", F.when(F.size(hits) > 0, found).otherwise(empty))
            .drop("__words", "__hits"))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence names, their places and all licence labels of every document."""
    scanned = scan_licences(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    every = F.col("matches")
    named = F.filter(every, lambda m: m["named"])
    labels = lambda found: F.array_join(F.array_sort(F.array_distinct(found["label"])), ",")
    return scanned.select(
        "doc_id", "n_words", F.size(named).cast("long").alias("n_base"),
        F.array_min(named["start"]).cast("long").alias("first_word"), F.array_max(named["start"]).cast("long").alias("last_word"),
        labels(named).alias("base_labels"), labels(every).alias("labels"),
        F.coalesce(F.array_max(every["score"]), F.lit(0.0)).alias("score"))
