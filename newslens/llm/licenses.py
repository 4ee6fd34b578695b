"""License notices in documents, found by ordered signature rules.

A rule is a regular expression over a text's words. Only rules whose keyword
occurs in a text are tried. Where detections overlap, one that lies within
another is dropped, and of two at the same words the higher priority stays.
"""

from __future__ import annotations

import json
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.llm.quality import let
from newslens.sources.tables import read_dataset

#: Everything between words: all of ASCII but letters and digits.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Phrases that always count, with their labels.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: What the usual file headers put between the name and the version of a GNU license.
PUBLISHED = "(?: as published by the free software foundation(?: either)?)?"

#: label, keyword that every notice of the license holds, its names as words.
LICENSES = [
    ("0bsd", "bsd", "0bsd|zero clause bsd"),
    ("afl-3", "academic", "academic free(?: license)?(?: version| v)?(?: v?3)?"),
    ("agpl-3", "gpl|affero", f"(?:gnu )?(?:agpl|affero general public license){PUBLISHED}(?: version| v)?(?: ?v?3)?(?: 0)?"),
    ("apache-2", "apache", "apache(?: software)?(?: license)?(?: version| v)? v?2(?: 0)?"),
    ("artistic-2", "artistic", "artistic(?: license)?(?: version| v)?(?: 2)?(?: 0)?"),
    ("blueoak-1", "blue oak", "blue oak model(?: license)?"),
    ("bsd", "bsd", "bsd(?: style)?"),
    ("bsd-2-clause", "bsd", "(?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd)"),
    ("bsd-3-clause", "bsd", "(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)"),
    ("bsl-1", "boost", "boost software(?: license)?(?: version| v)?(?: 1)?(?: 0)?"),
    ("busl-1.1", "business source", "business source(?: license)?(?: version| v)?(?: 1 1)?"),
    ("cc-by", "creative commons|cc by", "(?:cc by|creative commons (?:attribution|by))(?: [1-4] [05])?(?: international| unported| generic)?"),
    ("cc-by-nc", "creative commons|cc by", "(?:cc by nc|creative commons (?:attribution|by) (?:nc|non ?commercial))(?: [1-4] [05])?(?: international| unported| generic)?"),
    ("cc-by-nc-nd", "creative commons|cc by", "(?:cc by nc nd|creative commons (?:attribution|by) (?:nc|non ?commercial) (?:nd|no ?deriv(?:ative)?s?(?: works)?))(?: [1-4] [05])?(?: international| unported| generic)?"),
    ("cc-by-nc-sa", "creative commons|cc by", "(?:cc by nc sa|creative commons (?:attribution|by) (?:nc|non ?commercial) (?:sa|share ?alike))(?: [1-4] [05])?(?: international| unported| generic)?"),
    ("cc-by-nd", "creative commons|cc by", "(?:cc by nd|creative commons (?:attribution|by) (?:nd|no ?deriv(?:ative)?s?(?: works)?))(?: [1-4] [05])?(?: international| unported| generic)?"),
    ("cc-by-sa", "creative commons|cc by", "(?:cc by sa|creative commons (?:attribution|by) (?:sa|share ?alike))(?: [1-4] [05])?(?: international| unported| generic)?"),
    ("cc0", "cc0|cc zero", "(?:cc0|cc zero)(?: 1 0)?(?: universal)?"),
    ("cddl-1", "common development|cddl", "(?:cddl|common development and distribution license)(?: version| v)?(?: 1 [01])?"),
    ("cecill-2", "cecill", "cecill(?: [bc])?(?: 2 [01])?"),
    ("cpl-1", "common public", "common public(?: license)?(?: version| v)?(?: 1 0)?"),
    ("ecl-2", "educational", "educational community(?: license)?(?: version| v)?(?: 2 0)?"),
    ("epl-2", "eclipse", "eclipse public(?: license)?(?: version| v)?(?: v?2)?(?: 0)?"),
    ("eupl-1.2", "eupl|european union", "(?:eupl|european union public licen[cs]e)(?: version| v)?(?: 1 2)?"),
    ("gfdl-1.3", "documentation|gfdl", "(?:gfdl|gnu free documentation license)(?: version| v)?(?: 1 3)?"),
    ("gpl", "gpl|general public", "(?:gnu )?(?:gpl|general public license)"),
    ("gpl-2", "gpl|general public", f"(?:(?:gnu )?gpl|gnu general public license{PUBLISHED})(?: version| v)? ?v?2(?: 0)?|version 2(?: 0)? of the gnu general public license"),
    ("gpl-3", "gpl|general public", f"(?:(?:gnu )?gpl|gnu general public license{PUBLISHED})(?: version| v)? ?v?3(?: 0)?|version 3(?: 0)? of the gnu general public license"),
    ("isc", "isc", "isc"),
    ("lgpl", "lgpl|lesser|library general", "(?:gnu )?(?:lgpl|(?:lesser|library) general public license)"),
    ("lgpl-2.1", "lgpl|lesser", f"(?:(?:gnu )?lgpl|gnu lesser general public license{PUBLISHED})(?: version| v)? ?v?2 1|version 2 1 of the gnu lesser general public license"),
    ("lgpl-3", "lgpl|lesser", f"(?:(?:gnu )?lgpl|gnu lesser general public license{PUBLISHED})(?: version| v)? ?v?3(?: 0)?|version 3(?: 0)? of the gnu lesser general public license"),
    ("lppl-1.3", "latex|lppl", "(?:lppl|latex project public license)(?: version| v)?(?: 1 3c?)?"),
    ("mit", "mit|expat", "(?:mit|expat)"),
    ("mpl-2", "mozilla|mpl", "(?:mpl|mozilla public license)(?: version| v)? ?v?2(?: 0)?"),
    ("ms-pl", "microsoft", "microsoft public"),
    ("ms-rl", "microsoft", "microsoft reciprocal"),
    ("ncsa", "illinois|ncsa", "(?:ncsa|university of illinois ncsa)(?: open source)?"),
    ("odbl-1", "open database|odbl", "(?:odbl|open database license)(?: version| v)?(?: 1 0)?"),
    ("ofl-1.1", "open font", "(?:sil )?open font(?: license)?(?: version| v)?(?: 1 1)?"),
    ("osl-3", "open software", "open software(?: license)?(?: version| v)?(?: 3 0)?"),
    ("postgresql", "postgresql", "postgresql"),
    ("python-2", "python", "(?:psf|python software foundation)(?: license)?(?: version| v)?(?: 2)?"),
    ("unlicense", "unlicense", "unlicense"),
    ("vim", "vim", "vim"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("zlib", "zlib", "zlib(?: libpng)?"),
    ("zpl-2.1", "zope", "zope public(?: license)?(?: version| v)?(?: 2 1)?"),
]

TERMS = "(?:the |an? )?(?:(?:terms|conditions|terms and conditions) of (?:the |an? )?)?"

#: How notices name a license: the wording, a sign that every such notice holds, and how sure it is from 0 to 100.
#: The last one is a further license of a list, as in "licensed under MIT or Apache 2".
WORDINGS = [
    ("spdx license identifier {}", "spdx", 95),
    ("licen[cs]ed (?:to you )?under " + TERMS + "{}(?: licen[cs]e)?", "licen[cs]ed", 90),
    ("(?:released|distributed|available|published|provided) under " + TERMS + "{}(?: licen[cs]e)?", " under ", 85),
    ("subject to " + TERMS + "{}(?: licen[cs]e)?", "subject to ", 75),
    ("under (?:the )?(?:terms|conditions|terms and conditions) of (?:the |an? )?{}(?: licen[cs]e)?", "under ", 80),
    ("governed by (?:the |an? )?{}(?: licen[cs]e)?", "governed by ", 75),
    ("licen[cs]e {}", "licen[cs]e ", 65),
    ("{} licen[cs]e", " licen[cs]e", 60),
    ("(?<= or | and | or the | and the ){}(?: licen[cs]e)?(?<= (?:licen[cs]ed|released|available|distributed) under [a-z0-9 ]{{1,90}})", " under ", 80),
]

GRANTED = "permission is hereby granted free of charge to any person obtaining a copy"
RETAIN = "redistributions of source code must retain the above copyright notice"
ENDORSE = "used to endorse or promote products"
CC_PAGE = "creativecommons org licen[cs]es "
CC_VERSION = "(?: [1-4] [05])?"


def within(words: int) -> str:
    """Up to so many words of any kind, then a blank."""
    return f"(?: [^ ]+){{0,{words}}}? "


#: The licenses' own texts and addresses: label, keyword, pattern, how sure. Where one text
#: starts like another, the longer match covers the shorter one.
LICENSE_TEXTS = [
    ("mit", "hereby granted", GRANTED, 90),
    ("mit-0", "hereby granted", GRANTED + within(50) + "furnished to do so the software is provided", 95),
    ("ncsa", "to deal with the software", GRANTED + within(15) + "to deal with the software" + within(60) + "redistributions of source code must retain", 95),
    ("bsl-1", "hereby granted", "permission is hereby granted free of charge to any person or organization obtaining a copy", 95),
    ("isc", "hereby granted", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided that", 95),
    ("0bsd", "hereby granted", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted(?! provided)", 95),
    ("postgresql", "hereby granted", "permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted", 95),
    ("bsd-2-clause", "redistributions of source", RETAIN, 85),
    ("bsd-3-clause", "redistributions of source", RETAIN + within(85) + ENDORSE, 95),
    ("bsd-4-clause", "all advertising materials", RETAIN + within(60) + "all advertising materials mentioning features" + within(85) + ENDORSE, 95),
    ("apache-1.1", "end user documentation", RETAIN + within(60) + "the end user documentation included with the redistribution" + within(85) + ENDORSE, 95),
    ("zlib", "held liable", "without any express or implied warranty in no event (?:will|shall) the authors? be held liable for any damages", 90),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain", 95),
    ("wtfpl", "what the fuck you want", "do what the fuck you want to public license", 95),
    ("cc0", "waived all copyright", "to the extent possible under law" + within(20) + "ha(?:s|ve) waived all copyright", 95),
    ("cc0", "creativecommons", "creativecommons org publicdomain zero(?: 1 0)?", 95),
    *[(f"cc-{kind.replace(' ', '-')}", "creativecommons", CC_PAGE + kind + CC_VERSION, 95) for kind in ("by", "by nc", "by nc nd", "by nc sa", "by nd", "by sa")],
    ("gpl-2", "june 1991", "gnu general public license version 2 june 1991", 95),
    ("gpl-3", "29 june 2007", "gnu general public license version 3 29 june 2007", 95),
    ("lgpl-2.1", "february 1999", "gnu lesser general public license version 2 1 february 1999", 95),
    ("lgpl-3", "29 june 2007", "gnu lesser general public license version 3 29 june 2007", 95),
    ("agpl-3", "19 november 2007", "gnu affero general public license version 3 19 november 2007", 95),
    ("mpl-2", "mozilla", "mozilla public license version 2 0 1 definitions", 95),
    ("epl-2", "eclipse", "eclipse public license v 2 0 the accompanying program is provided", 95),
    ("artistic-2", "artistic", "the artistic license 2 0 copyright", 95),
]

#: Notices that name no license of the list: label, keyword, pattern, how sure.
OTHER_NOTICES = [
    ("all-rights-reserved", "reserved", "all rights reserved", 50),
    ("public-domain", "domain", "(?:dedicated to|released into|placed in|in) the public domain", 50),
]

#: A text without a sign of any rule has no notice.
GATE = "(?i)" + "|".join(
    dict.fromkeys([sign for _, sign, _ in WORDINGS] + [k for _, keys, _, _ in LICENSE_TEXTS + OTHER_NOTICES for k in keys.split("|")] + [*BASE_PHRASES])
)

RULE_TYPE = "array<struct<label:string,keywords:array<string>,pattern:string,sure:int,base:boolean>>"


def signature_rules() -> list[dict]:
    """All rules in order: base phrases, then every wording of every license, their texts, then other notices."""
    rule = lambda label, keywords, pattern, sure, base=False: {
        "label": label, "keywords": keywords.split("|"), "pattern": f"(?<= )(?:{pattern})(?= )", "sure": sure, "base": base,
    }
    return [
        *[rule(label, phrase, phrase, 100, True) for phrase, label in BASE_PHRASES.items()],
        *[rule(label, key, w.format(f"(?:{names})"), sure) for label, key, names in LICENSES for w, _, sure in WORDINGS],
        *[rule(*notice) for notice in LICENSE_TEXTS + OTHER_NOTICES],
    ]


def _detections(words: Column, rule: Column) -> Column:
    """All places of one rule: ``words`` starts, ends and is separated with one blank.

    Matches are marked with control characters, which no word holds; the number
    of blanks before a mark gives the word it stands at.
    """
    marked = F.split(F.regexp_replace(words, rule["pattern"], F.lit("\x01$0\x02")), "\x01")
    blanks = lambda part: F.length(part) - F.length(F.replace(part, F.lit(" "), F.lit("")))
    start = F.struct(F.lit(-1).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("found"))

    def step(state: Column, part: Column) -> Column:
        end = state["at"] + blanks(F.substring_index(part, "\x02", 1))
        found = F.when(part.contains("\x02"), F.array(F.struct(state["at"].alias("start"), end.alias("end"))))
        return F.struct(
            (state["at"] + blanks(part)).alias("at"),
            F.concat(state["found"], F.coalesce(found, F.array().cast("array<struct<start:int,end:int>>"))).alias("found"),
        )

    spans = F.aggregate(marked, start, step, lambda state: state["found"])
    return F.transform(
        spans,
        lambda s: F.struct(
            s["start"].alias("start"), (-s["end"]).alias("minus_end"), (-rule["sure"]).alias("minus_sure"), rule["label"].alias("label"), rule["base"].alias("base")
        ),
    )


def _outermost(found: Column) -> Column:
    """Labels and best certainty of the detections that lie within no other one."""
    start = F.struct(F.lit(-1).alias("end"), F.array().cast("array<string>").alias("labels"), F.lit(0).alias("sure"))

    def step(state: Column, span: Column) -> Column:
        inside = -span["minus_end"] <= state["end"]
        return F.struct(
            F.greatest(state["end"], -span["minus_end"]).alias("end"),
            F.when(inside, state["labels"]).otherwise(F.array_union(state["labels"], F.array(span["label"]))).alias("labels"),
            F.when(inside, state["sure"]).otherwise(F.greatest(state["sure"], -span["minus_sure"])).alias("sure"),
        )

    return F.aggregate(found, start, step)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, detections, outer) for every row of ``docs``, from its whole text.

    ``detections`` are all places found, by first word: start, minus_end (negated
    last word), minus_sure, label and base; null if the text has no sign of a
    notice. ``outer`` has the labels and certainty left after suppression. A null text is empty.
    """
    words = F.trim(F.regexp_replace(F.coalesce(F.col("text").cast("string"), F.lit("")), BETWEEN_WORDS, " "))
    rules = F.from_json(F.lit(json.dumps(signature_rules())), RULE_TYPE)

    def found(text: Column) -> Column:
        tried = F.filter(rules, lambda r: F.exists(r["keywords"], lambda k: text.contains(k)))
        return F.sort_array(F.flatten(F.transform(tried, lambda r: _detections(text, r))))

    lowered = F.translate(F.concat(F.lit(" "), F.col("words"), F.lit(" ")), string.ascii_uppercase, string.ascii_lowercase)
    scanned = docs.select(F.col("doc_id").cast("long"), words.alias("words")).select(
        "doc_id",
        F.when(F.col("words") == "", 0)
        .otherwise(F.length("words") - F.length(F.replace("words", F.lit(" "), F.lit(""))) + 1)
        .cast("long")
        .alias("n_words"),
        F.when(
            F.col("words").rlike(GATE),
            let(let(lowered, found), lambda d: F.struct(d.alias("detections"), _outermost(d).alias("outer"))),
        ).alias("scan"),
    )
    return scanned.select("doc_id", "n_words", "scan.detections", "scan.outer")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License labels of every document, with the places of the base phrases."""
    found = scan_licenses(read_dataset(spark, data_dir, "documents"))
    base = F.filter(F.coalesce("detections", F.array()), lambda d: d["base"])
    base_labels = F.array_distinct(F.transform(F.col("based"), lambda d: d["label"]))
    joined = lambda labels: F.array_join(F.array_sort(labels), ",")
    return found.withColumn("based", base).select(
        "doc_id",
        "n_words",
        F.size("based").cast("long").alias("n_base"),
        F.array_min(F.transform("based", lambda d: d["start"])).cast("long").alias("first_word"),
        F.array_max(F.transform("based", lambda d: d["start"])).cast("long").alias("last_word"),
        joined(base_labels).alias("base_labels"),
        joined(F.array_union(base_labels, F.coalesce("outer.labels", F.array()))).alias("labels"),
        (F.coalesce("outer.sure", F.lit(0)) / 100).alias("score"),
    )
