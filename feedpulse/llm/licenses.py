"""Recognition of licences by the sentences that announce or spell them out.

A document is normalised and searched for known licence sentences, which may be wrapped over
several lines and carry comment marks, and for statements within any sentence that name a licence
(``... is licensed under the MIT License``, ``SPDX-License-Identifier: MIT``). What remains of a
document is a short sequence of identifiers, and ordered rules name the licences from it: the first rules ask for longer sequences, so a full text is not mistaken for
the shorter licence that it contains.

All of it is an expression over one row; texts without a word that each known sentence has in
common with the others are passed over.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.text import text_of

#: Every known sentence holds one of these.
SIGNAL = r"(?i)licen[sc]e|permission|redistribution|warrant|public\W+domain|rights\W+reserved|neighbou?ring\W+rights"

#: Known sentences in normal form: lower-case words and numbers with single blanks.
SENTENCES = {
    "mit-release": "released under the mit license",
    "mit-under": "licensed under the mit license",
    "mit-title": "the mit license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "apache-under": "licensed under the apache license version 2 0",
    "apache-under-the": "licensed under the apache license version 2 0 the license",
    "apache-use": "you may not use this file except in compliance with the license",
    "apache-copy": "you may obtain a copy of the license at",
    "gpl3-work": "this work is licensed under the gnu general public license version 3",
    "gpl3-under": "licensed under the gnu general public license version 3",
    "gpl2-under": "licensed under the gnu general public license version 2",
    "gpl-free": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "gpl2-free": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version",
    "lgpl-under": "licensed under the gnu lesser general public license version 3",
    "mpl-subject": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "bsd-conditions": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-names": "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "cc-by-nc": "licensed under cc by nc 4 0",
    "cc-by": "licensed under cc by 4 0",
    "cc-by-sa": "licensed under cc by sa 4 0",
    "cc-by-nc-work": "this work is licensed under a creative commons attribution noncommercial 4 0 international license",
    "cc-by-work": "this work is licensed under a creative commons attribution 4 0 international license",
    "cc-by-sa-work": "this work is licensed under a creative commons attribution sharealike 4 0 international license",
    "unlicense": "this is free and unencumbered software released into the public domain",
    "reserved": "all rights reserved",
}

#: The notice of the GNU licences, with the kind of licence and its version.
GNU_NOTICE = (
    "this {} is free software you can redistribute it and or modify it under the terms of the gnu {}general public license "
    "as published by the free software foundation either version {} of the license or at your option any later version"
)
GNU_NOTICES = {
    "LGPL-2.1-or-later": ("lesser ", "2 1"),
    "LGPL-3.0-or-later": ("lesser ", "3"),
    "AGPL-3.0-or-later": ("affero ", "3"),
}
SENTENCES |= {
    f"{name.lower()}-{work}": GNU_NOTICE.format(work, kind, version)
    for name, (kind, version) in GNU_NOTICES.items() for work in ("program", "library")
}

#: Names of licences besides their SPDX identifiers, without the words in ``FILLING``.
NAMES = {
    "MIT": ("mit", "expat"),
    "Apache-2.0": ("apache 2 0", "apache 2"),
    "BSD-2-Clause": ("bsd 2 clause", "2 clause bsd", "simplified bsd"),
    "BSD-3-Clause": ("bsd 3 clause", "3 clause bsd", "new bsd", "revised bsd"),
    "GPL-2.0": ("general public 2", "general public 2 0", "gpl 2", "gpl 2 0", "gplv2"),
    "GPL-2.0-or-later": ("general public 2 or later", "gpl 2 or later", "gplv2 or later"),
    "GPL-3.0": ("general public 3", "general public 3 0", "gpl 3", "gpl 3 0", "gplv3"),
    "GPL-3.0-or-later": ("general public 3 or later", "gpl 3 or later", "gplv3 or later"),
    "LGPL-2.1": ("lesser general public 2 1", "lgpl 2 1", "lgplv2 1"),
    "LGPL-2.1-or-later": ("lesser general public 2 1 or later",),
    "LGPL-3.0": ("lesser general public 3", "lesser general public 3 0", "lgpl 3", "lgpl 3 0", "lgplv3"),
    "LGPL-3.0-or-later": ("lesser general public 3 or later",),
    "AGPL-3.0": ("affero general public 3", "affero general public 3 0", "agpl 3", "agpl 3 0", "agplv3"),
    "AGPL-3.0-or-later": ("affero general public 3 or later",),
    "MPL-2.0": ("mozilla public 2 0", "mpl 2 0"),
    "EPL-2.0": ("eclipse public 2 0", "epl 2 0"),
    "ISC": ("isc",),
    "BSL-1.0": ("boost software 1 0",),
    "Unlicense": ("unlicense",),
    "Zlib": ("zlib",),
    "CC0-1.0": ("cc0", "cc0 1 0", "public domain dedication"),
    "CC-BY-4.0": ("cc by 4 0", "attribution 4 0"),
    "CC-BY-SA-4.0": ("cc by sa 4 0", "attribution sharealike 4 0"),
    "CC-BY-NC-4.0": ("cc by nc 4 0", "attribution noncommercial 4 0"),
    "CC-BY-ND-4.0": ("cc by nd 4 0", "attribution noderivatives 4 0"),
    "CC-BY-NC-SA-4.0": ("cc by nc sa 4 0", "attribution noncommercial sharealike 4 0"),
    "CC-BY-NC-ND-4.0": ("cc by nc nd 4 0", "attribution noncommercial noderivatives 4 0"),
}
#: What a statement of a licence begins with, and words that may stand within it and mean nothing.
OPENING = r"(?:licen[sc]ed|released|distributed|available|published|provided|covered|offered)[ |](?:under|by)|terms[ |]of|license[ |]identifier"
FILLING = r"(?:the|a|an|terms|of|gnu|creative|commons|version|v|license|licence|only)"
#: Part of the dedication to the public domain, which names whoever waives their rights.
WAIVER = "waived all copyright and related or neighboring rights"

STATED = {name: licence for licence, names in NAMES.items() for name in (re.sub("[^a-z0-9]+", " ", licence.lower()), *names)}

#: Licence and the sentences that show it, in this order with no other known one between.
RULES: list[tuple[str, tuple[str, ...]]] = [
    ("BSD-3-Clause", ("bsd-conditions", "bsd-source", "bsd-names")),
    ("BSD-3-Clause", ("bsd-conditions", "bsd-names")),
    ("BSD-2-Clause", ("bsd-conditions",)),
    ("MIT", ("mit-grant", "mit-notice")),
    ("MIT", ("mit-grant",)),
    ("MIT", ("mit-release",)),
    ("MIT", ("mit-under",)),
    ("MIT", ("mit-title",)),
    ("Apache-2.0", ("apache-under-the", "apache-use", "apache-copy")),
    ("Apache-2.0", ("apache-under-the",)),
    ("Apache-2.0", ("apache-under",)),
    ("GPL-3.0", ("gpl3-work",)),
    ("GPL-3.0", ("gpl3-under",)),
    ("GPL-3.0-or-later", ("gpl-free",)),
    ("GPL-2.0", ("gpl2-under",)),
    ("GPL-2.0-or-later", ("gpl2-free",)),
    ("LGPL-3.0", ("lgpl-under",)),
    ("MPL-2.0", ("mpl-subject",)),
    ("ISC", ("isc-grant",)),
    ("CC-BY-NC-4.0", ("cc-by-nc",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-work",)),
    ("CC-BY-SA-4.0", ("cc-by-sa",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-work",)),
    ("CC-BY-4.0", ("cc-by",)),
    ("CC-BY-4.0", ("cc-by-work",)),
    ("Unlicense", ("unlicense",)),
    *((licence, (f"{licence.lower()}-{work}",)) for licence in GNU_NOTICES for work in ("program", "library")),
    *((licence, (f"stated-{licence}",)) for licence in NAMES),
    ("Proprietary", ("reserved",)),
]


def sentence_ids(text: Column) -> Column:
    """Identifiers of a text's known licence sentences and statements, in order.

    A known sentence starts and ends at a line break, at an end of the text or where a blank
    follows ``.``, ``!``, ``?``, ``:`` or ``;``. It may hold such places too, as wrapped lines do.
    A statement can stand anywhere.
    """
    marked = F.regexp_replace(F.lower(text), r"(?<=[.!?:;])[ \t]", "\n")
    normal = F.regexp_replace(F.regexp_replace(marked, r"[^a-z0-9\n]+", " "), r" ?\n[ \n]*", "|")
    normal = F.regexp_replace(normal, r"(?<![a-z0-9])v(?=[0-9])", "v ")

    def any_of(phrases: list[str], gap: str) -> str:
        return "|".join(p.replace(" ", gap) for p in sorted(phrases, key=len, reverse=True))

    sentence = rf"(?<![^|]) ?(?:{any_of([*SENTENCES.values()], '[ |]')})(?= ?(?:\||$))"
    filled = rf"(?:[ |]{FILLING})*[ |]"
    statement = rf"(?<![a-z0-9])(?:{OPENING}){filled}(?:{any_of([*STATED], filled)})(?![a-z0-9])|{WAIVER.replace(' ', '[ |]')}"
    known = {sentence: name for name, sentence in SENTENCES.items()} | {name: f"stated-{licence}" for name, licence in STATED.items()} | {WAIVER: "stated-CC0-1.0"}
    ids = F.create_map(*[F.lit(x) for pair in known.items() for x in pair])

    def identified(match: Column) -> Column:
        phrase = F.trim(F.translate(match, "|", " "))
        name = F.regexp_replace(F.regexp_replace(phrase, f"^(?:{OPENING})", ""), f"(?<![a-z0-9]){FILLING}(?![a-z0-9])", "")
        return F.coalesce(F.try_element_at(ids, phrase), F.try_element_at(ids, F.trim(F.regexp_replace(name, " +", " "))))

    found = F.transform(F.regexp_extract_all(normal, F.lit(f"{sentence}|{statement}"), F.lit(0)), identified)
    return F.when(text.rlike(SIGNAL), found).otherwise(F.array().cast("array<string>"))


def recognise(docs: DataFrame) -> DataFrame:
    """Add ``sentences``, the known ones in order, and ``licenses``, all that the rules find.

    Each rule takes its sentences out of the sequence, so later and shorter ones don't find
    them again. Reserved rights count only without any other licence, since many licences follow
    such a line. A NULL or empty text has no licence.
    """
    found = docs.withColumn("sentences", sentence_ids(text_of()))
    left = F.concat(F.lit(";"), F.array_join("sentences", ";;"), F.lit(";"))

    def apply(state: Column, rule: Column) -> Column:
        hit = F.contains(state["left"], rule["sentences"]) & ((rule["license"] != "Proprietary") | (F.size(state["licenses"]) == 0))
        return F.struct(
            F.when(hit, F.replace(state["left"], rule["sentences"], F.lit("|"))).otherwise(state["left"]).alias("left"),
            F.when(hit, F.array_union(state["licenses"], F.array(rule["license"]))).otherwise(state["licenses"]).alias("licenses"),
        )

    rules = F.array(*[
        F.struct(F.lit(name).alias("license"), F.lit("".join(f";{s};" for s in sequence)).alias("sentences")) for name, sequence in RULES
    ])
    none = F.array().cast("array<string>")
    licenses = F.aggregate(rules, F.struct(left.alias("left"), none.alias("licenses")), apply, lambda state: state["licenses"])
    return found.withColumn("licenses", F.when(F.size("sentences") > 0, licenses).otherwise(none))
