"""Licence scan with a positional index of rare licence words.

Every licence template is a run of words. Its index holds the template's words
with their positions, rarest first by inverse document frequency in the scanned
corpus. A text is searched in three steps, all inside Spark's own functions:

1. look up only the words that are the rarest word some template cannot do without
   (its anchor);
2. each hit proposes a template start (`position in text - position in template`);
   the template's other rare words must stand at the same relative positions;
3. the template's key phrases must stand there word by word.

A template found through step 2 with few gaps counts as found, so small edits of
long notices are tolerated; its key phrases never are.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """A licence notice: its label, its words, and the phrases that may not differ."""

    label: str
    text: str
    keys: tuple[str, ...] = ()
    base: bool = False


# Short phrases that name a licence; every word counts.
PHRASES = (
    Template("gpl", "gnu general public license", base=True),
    Template("apache", "apache license", base=True),
    Template("cc-by", "cc by", base=True),
    Template("mit", "mit license", base=True),
)

# Widely used licence notices, by telling words of each.
NOTICES = (
    Template("apache", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license",
             ("apache license", "in compliance with the license")),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license",
             ("free software", "gnu general public license")),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
             ("permission is hereby granted free of charge",)),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
             ("redistribution and use in source and binary forms",)),
    Template("mpl", "this source code form is subject to the terms of the mozilla public license",
             ("mozilla public license",)),
    Template("bsl", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license",
             ("person or organization obtaining a copy",)),
    Template("epl", "this program and the accompanying materials are made available under the terms of the eclipse public license",
             ("eclipse public license",)),
    Template("gfdl", "permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license",
             ("gnu free documentation license",)),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
             ("copy modify and or distribute this software",)),
    Template("ofl", "this font software is licensed under the sil open font license", ("open font license",)),
    Template("postgresql", "permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted",
             ("without a written agreement",)),
    Template("unlicense", "this is free and unencumbered software released into the public domain", ("unencumbered software",)),
    Template("zlib", "in no event will the authors be held liable for any damages arising from the use of this software",
             ("will the authors be held liable",)),
    # Names that stand for a licence without its notice; every word counts.
    Template("agpl", "gnu affero general public license"),
    Template("artistic", "artistic license 2 0"),
    Template("cc-by", "creative commons attribution 4 0 international"),
    Template("cc-by-nc", "cc by nc"),
    Template("cc-by-nc", "creative commons attribution noncommercial"),
    Template("cc-by-nd", "cc by nd"),
    Template("cc-by-nd", "creative commons attribution noderivatives"),
    Template("cc-by-sa", "cc by sa"),
    Template("cc-by-sa", "creative commons attribution sharealike"),
    Template("cc0", "cc0 1 0"),
    Template("cddl", "common development and distribution license"),
    Template("eupl", "european union public licence"),
    Template("lgpl", "gnu lesser general public license"),
    Template("ms-pl", "microsoft public license"),
    Template("odbl", "open database license"),
    Template("psf", "python software foundation license"),
)

# Share of a notice's index weight that must stand in place; the rest may be edited.
MIN_AGREEMENT = 0.7


def text_words(text: Column) -> Column:
    """Words of a text after folding A-Z: digits, letters and everything outside ASCII."""
    folded = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(folded, NOT_WORD), "")


def _listed(words: list[str]) -> Column:
    """Words without blanks as one array literal."""
    return F.split(F.lit(" ".join(words)), " ")


def word_weights(docs: DataFrame, templates: tuple[Template, ...]) -> dict[str, float]:
    """Inverse document frequency of each template word over all documents.

    The result has one entry per distinct template word, whatever the corpus size.
    """
    vocabulary = sorted({w for t in templates for w in t.text.split()})
    wanted = _listed(vocabulary)
    seen = F.array_intersect(text_words(F.col("text")), wanted)
    counts = docs.select(F.explode(F.concat(seen, F.array(F.lit("")))).alias("word")).groupBy("word").count().collect()
    found = {r["word"]: r["count"] for r in counts}
    total = found.get("", 0)
    return {w: _idf(total, found.get(w, 0)) for w in vocabulary}


def _idf(total: int, n: int) -> float:
    import math

    return math.log((total + 1) / (n + 0.5)) + 1e-6


def _anchor(template: Template, weights: dict[str, float]) -> int:
    """Position of the rarest word among those that may not differ."""
    parts = template.text.split()
    fixed = range(len(parts)) if not template.keys else [
        i for key in template.keys for i in range(_offset(parts, key.split()), _offset(parts, key.split()) + len(key.split()))
    ]
    return max(fixed, key=lambda i: (weights[parts[i]], -i))


def _offset(parts: list[str], phrase: list[str]) -> int:
    return next(i for i in range(len(parts)) if parts[i : i + len(phrase)] == phrase)


def _starts(words: Column, hits: Column, template: Template, weights: dict[str, float]) -> Column:
    """Places where `template` stands: proposed by its anchor, checked by the other words and the key phrases."""
    parts = template.text.split()
    anchor = _anchor(template, weights)
    total = sum(weights[w] for w in parts)
    proposed = F.transform(
        F.filter(hits, lambda h: h["word"] == parts[anchor]), lambda h: h["at"] - F.lit(anchor)
    )

    # One literal per template keeps the plan quick to build, however many words its notices have.
    shares = _listed([repr(weights[w]) for w in parts]).cast("array<double>")

    def holds(start: Column, phrase: list[str], offset: int) -> Column:
        at = start + F.lit(offset)
        return F.when(at >= 0, F.slice(words, at + 1, len(phrase)) == _listed(phrase)).otherwise(False)

    def stands(start: Column) -> Column:
        if template.base or not template.keys:
            return holds(start, parts, 0)
        # get() is NULL outside the text, before its first word and after its last
        agreed = F.transform(_listed(parts), lambda w, i: F.when(F.get(words, start + i) == w, F.get(shares, i)).otherwise(0.0))
        ok = F.aggregate(agreed, F.lit(0.0), lambda x, y: x + y) >= MIN_AGREEMENT * total
        for phrase in template.keys:
            ok = ok & holds(start, phrase.split(), _offset(parts, phrase.split()))
        return ok

    return F.filter(proposed, stands)


def scan_licenses(docs: DataFrame, phrases: tuple[Template, ...] = PHRASES, notices: tuple[Template, ...] = NOTICES) -> DataFrame:
    """One row per document with the licences its whole text names.

    Needs columns doc_id and text; others are ignored. Returns

    - n_words: words of the text;
    - n_base, first_word, last_word: how often a phrase of `phrases` stands in
      the text, and the smallest and largest word position (from 0) where one does;
    - base_labels: labels of the phrases found; labels: also those of `notices`
      (distinct, sorted, joined by commas);
    - score: 1 for a phrase, 0.9 for a notice alone, else 0;
    - n_notices: places where a notice stands.

    A NULL or empty text has no words and no licence. Repeated documents each get their row.
    """
    templates = phrases + notices
    weights = word_weights(docs, templates)
    anchors = sorted({t.text.split()[_anchor(t, weights)] for t in templates})
    indexed = F.array(*[F.lit(w) for w in anchors])

    words = docs.select("doc_id", text_words(F.col("text")).alias("words"))
    hits = F.when(
        F.arrays_overlap("words", indexed),
        F.filter(
            F.transform("words", lambda w, i: F.when(w.isin(anchors), F.struct(w.alias("word"), i.alias("at")))),
            lambda h: h.isNotNull(),
        ),
    )
    found = words.select("doc_id", F.size("words").cast("long").alias("n_words"), "words", hits.alias("hits"))

    def places(group: tuple[Template, ...]) -> Column:
        # One struct per template, so a label appears with its own places.
        return F.array(*[
            F.struct(F.lit(t.label).alias("label"), _starts(F.col("words"), F.col("hits"), t, weights).alias("at"))
            for t in group
        ])

    nothing = F.array().cast("array<struct<label:string,at:array<int>>>")
    found = found.select(
        "doc_id",
        "n_words",
        F.when(F.col("hits").isNull(), nothing).otherwise(places(phrases)).alias("base"),
        F.when(F.col("hits").isNull(), nothing).otherwise(places(notices)).alias("more"),
    )

    def labels(column: Column) -> Column:
        return F.transform(F.filter(column, lambda t: F.size(t["at"]) > 0), lambda t: t["label"])

    def joined(column: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(column)), ",")

    base_places = F.flatten(F.transform("base", lambda t: t["at"]))
    more_places = F.flatten(F.transform("more", lambda t: t["at"]))
    return found.select(
        "doc_id",
        "n_words",
        F.size(base_places).cast("long").alias("n_base"),
        F.array_min(base_places).cast("long").alias("first_word"),
        F.array_max(base_places).cast("long").alias("last_word"),
        joined(labels(F.col("base"))).alias("base_labels"),
        joined(F.concat(labels(F.col("base")), labels(F.col("more")))).alias("labels"),
        F.when(F.size(base_places) > 0, 1.0).when(F.size(more_places) > 0, 0.9).otherwise(0.0).alias("score"),
        F.size(more_places).cast("long").alias("n_notices"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named in the whole text of every document of the `documents` table."""
    return scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
