"""License notices in texts, found through their rarest words.

Of every text only the words that occur in templates are kept, with their
positions. How many texts hold each of them tells how rare it is in this corpus.
An index lists each template under the rarest word of its key phrase, with the
place that the word has in it. One pass looks up a text's words there: a word's
place in the text and in a template give the template's start. The other words
near it are held against their places in that template only, and its key phrase
must be there in full. So a text costs as much with many templates as with few.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandgrid.session import run_folder

#: What stands between words, in which A-Z count as a-z.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Share of a template's words that must stand in their places.
SHARE = 0.7


@dataclass(frozen=True)
class Template:
    """A label, the words of its notice, and the key phrase among them; all of them if ``key`` is empty."""

    label: str
    text: str
    key: str = ""

    @property
    def words(self) -> list[str]:
        return self.text.split()

    @property
    def key_places(self) -> tuple[int, int]:
        key = (self.key or self.text).split()
        first = next(i for i in range(len(self.words)) if self.words[i : i + len(key)] == key)
        return first, first + len(key)


#: Short references to a license, which count wherever they stand in full.
PHRASES = (
    Template("mit", "under the mit license"),
    Template("apache-2", "apache license version 2"),
    Template("cc-by-nc", "cc by nc"),
)
#: Opening words of common license notices, and notices of one line.
NOTICES = (
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "permission is hereby granted"),
    Template("apache-2", "licensed under the apache license version 2 0 the license you may not use this file", "the apache license"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    Template("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license", "gnu general public license"),
    Template("mpl-2", "this source code form is subject to the terms of the mozilla public license", "mozilla public license"),
    Template("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
    Template("cc-by", "this work is licensed under a creative commons attribution license", "creative commons attribution"),
    Template("proprietary", "all rights reserved unauthorized copying of this file is strictly prohibited", "unauthorized copying"),
    # One-line notices, which have no words to spare.
    Template("gpl", "under the gnu general public license"),
    Template("gpl", "under the terms of the gnu general public license"),
    Template("gpl", "gnu general public license version"),
    Template("gpl", "under the gnu gpl"),
    Template("bsd", "under the bsd license"),
    Template("mpl-2", "mozilla public license version 2"),
    Template("unlicense", "under the unlicense"),
    Template("cc-by", "under cc by 4 0"),
    Template("lgpl", "gnu lesser general public license"),
    Template("agpl", "gnu affero general public license"),
    Template("apache-2", "under the apache license"),
    # Headings of license files.
    Template("mit", "the mit license"),
    Template("mit", "mit license copyright"),
    Template("bsd", "bsd 2 clause license"),
    Template("bsd", "bsd 3 clause license"),
    # Tags in source files.
    Template("mit", "spdx license identifier mit"),
    Template("apache-2", "spdx license identifier apache 2 0"),
    Template("bsd", "spdx license identifier bsd"),
    Template("gpl", "spdx license identifier gpl"),
    Template("lgpl", "spdx license identifier lgpl"),
    Template("agpl", "spdx license identifier agpl"),
    Template("mpl-2", "spdx license identifier mpl 2 0"),
    # Open licenses can have this line too, so it has a label of its own.
    Template("all-rights-reserved", "all rights reserved"),
)


def template_words(text: Column, vocabulary: list[str]) -> Column:
    """Struct of ``n``, the number of words, and ``found``, (word, position) of those in the vocabulary."""

    def pick(words: Column) -> Column:
        skipped = F.when(words[0] == "", 1).otherwise(0)  # a separator came first
        last = F.when((F.size(words) > 1) & (F.element_at(words, -1) == ""), 1).otherwise(0)
        placed = F.transform(words, lambda w, i: F.when(F.lower(w).isin(vocabulary), F.struct(w.alias("w"), (i - skipped).alias("i"))))
        lowered = lambda x: F.struct(F.translate(x["w"], UPPER, LOWER).alias("w"), x["i"].alias("i"))
        found = F.transform(F.filter(placed, lambda x: x.isNotNull()), lowered)
        return F.struct((F.size(words) - skipped - last).cast("long").alias("n"), F.filter(found, lambda x: x["w"].isin(vocabulary)).alias("found"))

    return F.transform(F.array(F.split(F.coalesce(text, F.lit("")), BETWEEN)), pick)[0]


def index(templates: tuple[Template, ...], rarity: dict[str, float]) -> dict[str, list[tuple[int, int]]]:
    """(template number, place) of each template's anchor, under that word: the rarest that its key phrase has once."""
    listed: dict[str, list[tuple[int, int]]] = {}
    for number, template in enumerate(templates):
        words, (first, last) = template.words, template.key_places
        single = [i for i in range(first, last) if words.count(words[i]) == 1]
        anchor = max(single, key=lambda i: rarity.get(words[i], float("inf")))
        listed.setdefault(words[anchor], []).append((number, anchor))
    return listed


def places(found: Column, templates: tuple[Template, ...], rarity: dict[str, float]) -> Column:
    """(template, start, share) of each place where a template's key phrase stands, with the share of its words in place."""
    listed = index(templates, rarity)
    entry = lambda number, at: F.struct(F.lit(number).alias("template"), F.lit(at).alias("at"))
    postings = F.create_map(*[x for w, entries in listed.items() for x in (F.lit(w), F.array(*(entry(*e) for e in entries)))])
    shape = lambda t: F.struct(F.array(*map(F.lit, t.words)).alias("words"), *(F.lit(i).alias(n) for n, i in zip(("first", "last"), t.key_places)))
    shapes = F.array(*map(shape, templates))

    def start(x: Column, k: Column) -> Column:
        at = lambda p: F.struct(p["template"], (x["i"] - p["at"]).alias("start"), F.greatest(k - p["at"], F.lit(0)).alias("k"), F.get(shapes, p["template"]).alias("t"))
        return F.transform(F.element_at(postings, x["w"]), at)

    def compare(hit: Column) -> Column:
        words, first, last = (hit["t"][c] for c in ("words", "first", "last"))
        near = F.slice(found, hit["k"] + 1, 2 * F.size(words))
        fits = F.filter(near, lambda x: (x["i"] >= hit["start"]) & (F.get(words, x["i"] - hit["start"]) == x["w"]))
        in_key = lambda x: (x["i"] >= hit["start"] + first) & (x["i"] < hit["start"] + last)
        row = lambda fit: F.struct(
            hit["template"], hit["start"].cast("long").alias("start"), (F.size(fit) / F.size(words)).alias("share"),
            (F.size(F.filter(fit, in_key)) == last - first).alias("key"),
        )
        return F.transform(F.array(fits), row)[0]

    anchors = F.transform(found, lambda x, k: F.when(x["w"].isin(list(listed)), start(x, k)))
    hits = F.flatten(F.filter(anchors, lambda x: x.isNotNull()))
    return F.filter(F.transform(hits, compare), lambda x: x["key"])


def scan_licenses(documents: DataFrame, phrases: tuple[Template, ...] = PHRASES, notices: tuple[Template, ...] = NOTICES) -> DataFrame:
    """The licenses that each text names.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored. One
    row per input row: ``doc_id``, ``n_words``, ``places`` (label and first
    word of every phrase), ``phrase_labels`` and ``labels`` (with those of the
    notices), both distinct and in order, and ``score``: 1 where a phrase
    stands, else the best share of a notice's words found in place. Null texts
    have no words. An empty table gives none.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "licenses")
    templates = (*phrases, *notices)
    vocabulary = sorted({w for t in templates for w in t.words})
    documents.select("doc_id", template_words(F.col("text"), vocabulary).alias("x")).select("doc_id", "x.*").write.parquet(f"{folder}/words")
    rows = spark.read.parquet(f"{folder}/words")
    held = rows.select(F.explode(F.array_distinct(F.transform("found", lambda x: x["w"]))).alias("w")).groupBy("w").count()
    rarity = {w: 1 / n for w, n in held.collect()}  # at most a row for each word of the templates

    label = F.array(*(F.lit(t.label) for t in templates))
    named = F.transform(places(F.col("found"), templates, rarity), lambda p: F.struct(F.get(label, p["template"]).alias("label"), p["start"], p["share"], p["template"]))
    labels = lambda x: F.transform(x, lambda p: p["label"])
    is_phrase = lambda p: p["template"] < len(phrases)
    kept = lambda wanted: F.transform(F.filter("named", wanted), lambda p: F.struct(p["label"], p["start"], p["share"]))
    every = kept(lambda p: is_phrase(p) & (p["share"] == 1))
    noticed = kept(lambda p: ~is_phrase(p) & (p["share"] >= SHARE))
    rows = rows.select("doc_id", F.col("n").alias("n_words"), named.alias("named"))
    rows = rows.select("doc_id", "n_words", every.alias("places"), noticed.alias("notices"))
    best = F.coalesce(F.array_max(F.transform("notices", lambda p: p["share"])), F.lit(0.0))
    return rows.select(
        "doc_id", "n_words", "places",
        F.sort_array(F.array_distinct(labels("places"))).alias("phrase_labels"),
        F.sort_array(F.array_distinct(F.concat(labels("places"), labels("notices")))).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(best).alias("score"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document names a license, and which."""
    found = scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
    starts = F.transform("places", lambda p: p["start"])
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        F.array_join("phrase_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score",
    )
