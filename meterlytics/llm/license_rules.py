"""Licences of documents, recognised by their sentences.

Licence texts differ in line breaks, comment signs, case and punctuation, hardly in wording.
Each sentence is normalised and looked up among known licence sentences, and the order of the
identifiers found in a document decides which licences it states. SPDX tags are read as expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlytics.sources.tables import table_path

#: Normalised sentence -> identifier.
SENTENCES = {
    "licensed under the apache license version 2 0": "apache2",
    "licensed under the apache license version 2 0 the license": "apache2",
    "you may not use this file except in compliance with the license": "apache2_comply",
    "spdx license identifier apache 2 0": "apache2",
    "released under the mit license": "mit",
    "licensed under the mit license": "mit",
    "spdx license identifier mit": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions": "mit_grant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "mit_notice",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd_grant",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer": "bsd_source",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution": "bsd_binary",
    "nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission": "bsd_endorse",
    "the name of the author may not be used to endorse or promote products derived from this software without specific prior written permission": "bsd_endorse",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies": "isc",
    "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies": "isc",
    "released under the isc license": "isc",
    "licensed under the isc license": "isc",
    "spdx license identifier isc": "isc",
    # The notice says "v. 2.0", where a sentence seems to end.
    "this source code form is subject to the terms of the mozilla public license v": "mpl2",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl2",
    "licensed under the mozilla public license version 2 0": "mpl2",
    "spdx license identifier mpl 2 0": "mpl2",
    "all rights reserved": "reserved",
}

#: In this order: sentence identifiers that follow each other -> licence. A rule uses up the
#: sentences that it matches, so the longer form of a licence comes before the shorter one.
RULES = (
    (("bsd_grant", "bsd_source", "bsd_binary", "bsd_endorse"), "BSD-3-Clause"),
    (("bsd_grant", "bsd_source", "bsd_binary"), "BSD-2-Clause"),
    (("mit_grant", "mit_notice"), "MIT"),
    (("apache2", "apache2_comply"), "Apache-2.0"),
)

#: Identifiers that state a licence by themselves, where no rule has used them up.
ALONE = {"apache2": "Apache-2.0", "mit": "MIT", "isc": "ISC", "mpl2": "MPL-2.0", "reserved": "All rights reserved"}


def _add_gnu(name: str, short: str, version: str) -> None:
    """Notices of one version of a GNU licence, with and without later ones.

    They begin "This program is free software" or with another name, and a colon or semicolon
    ends that part; some have a comma there.
    """
    number, key = version.replace(".", " "), f"{short}{version.replace('.', '_')}"
    full = version if "." in version else f"{version}.0"
    terms, by = "you can redistribute it and or modify it under the terms of", "as published by the free software foundation"
    later = [f"{terms} the {name} {by} either version {number}{of} or at your option any later version" for of in (" of the license", "")]
    only = [f"{terms} the {name} {by} version {number}{of}" for of in (" of the license", "")]
    only += [f"{terms} the {name} version {number} {by}", f"{terms} version {number} of the {name} {by}"]
    for kind, suffix, notices in (("_later", "or later", later), ("", "only", only)):
        own = [start + x for x in notices for start in ("", "this program is free software ", "this library is free software ")]
        end = " or later" if kind else ""
        own += [f"{start}licensed under the {name} version {number}{end}" for start in ("", "this work is ")]
        own.append(f"spdx license identifier {short} {full.replace('.', ' ')} {suffix}")
        SENTENCES.update(dict.fromkeys(own, key + kind))
        ALONE[key + kind] = f"{short.upper()}-{full}-{suffix.replace(' ', '-')}"


def _add_creative_commons(kind: str, short: str, version: str, region: str) -> None:
    key, number = f"cc_{short.replace(' ', '_')}{version[0]}", version.replace(".", " ")
    own = [f"this work is licensed under {a} creative commons {kind} {number} {region} license" for a in ("a", "the")]
    own += [f"{start}cc {short} {number}" for start in ("licensed under ", "this work is licensed under ")]
    SENTENCES.update(dict.fromkeys([*own, f"spdx license identifier cc {short} {number}"], key))
    ALONE[key] = f"CC-{short.upper().replace(' ', '-')}-{version}"


for _name, _short, _versions in (
    ("gnu general public license", "gpl", ("2", "3")),
    ("gnu lesser general public license", "lgpl", ("2", "2.1", "3")),
    ("gnu library general public license", "lgpl", ("2",)),
    ("gnu affero general public license", "agpl", ("3",)),
):
    for _version in _versions:
        _add_gnu(_name, _short, _version)
_add_creative_commons("attribution noncommercial", "by nc", "4.0", "international")
_add_creative_commons("attribution sharealike", "by sa", "4.0", "international")
_add_creative_commons("attribution sharealike", "by sa", "3.0", "unported")
_add_creative_commons("attribution", "by", "4.0", "international")

#: Every known sentence holds one of these; single words, since a line may end between any two.
_HINT = "(?i)licen[sc]e|permission|redistribut|software|reserved"


#: Ends of sentences. GNU notices go on after "Foundation;" and SPDX lines after "Identifier:".
_ENDS = r"(?i)[.!?]+(?=\s|$)|(?<!foundation|identifier)[;:]+(?=\s|$)|\n\s*\n"


def _look_up(known: dict[str, str], key: Column) -> Column:
    return F.try_element_at(F.create_map(*(F.lit(x) for pair in known.items() for x in pair)), key)


def _identifier(sentence: Column) -> Column:
    words = F.trim(F.regexp_replace(F.lower(sentence), "[^a-z0-9]+", " "))
    # "Neither the name of ... nor": any name may stand there, and one such as "Example Inc." ends a sentence.
    return _look_up(SENTENCES, F.when(words.startswith("neither the name of "), F.regexp_replace(words, "^.* (?=nor the names? of )", "")).otherwise(words))


def _identifiers(text: Column) -> Column:
    """Known sentences in order. A sentence may run over several lines; one that isn't known as a
    whole is looked up line by line, since headings and notices often lack a full stop."""

    def of(sentence: Column) -> Column:
        whole = _identifier(sentence)
        return F.when(whole.isNotNull(), F.array(whole)).otherwise(F.transform(F.split(sentence, r"\n"), _identifier))

    return F.filter(F.flatten(F.transform(F.split(text, _ENDS), of)), lambda x: x.isNotNull())


_TAG = r"(?i)SPDX-License-Identifier:[ \t]*([\w.+() \t-]+)"
_NAMES = {name.lower(): name for name in (*ALONE.values(), *(name for _, name in RULES))}


def tagged_licenses(text: Column) -> Column:
    """Licences that SPDX tags name, those of expressions such as ``(MIT OR GPL-2.0+ WITH exception)`` one by one.

    GNU licences without a suffix get the one that says the same: ``GPL-2.0`` is ``GPL-2.0-only``.
    """
    parts = F.flatten(F.transform(F.regexp_extract_all(text, F.lit(_TAG), 1), lambda x: F.split(F.regexp_replace(x, r"(?i)\bWITH\s+\S+", " "), r"[\s()]+")))
    named = F.filter(parts, lambda x: x.rlike("^[A-Za-z0-9]") & ~F.upper(x).isin("OR", "AND", "NONE", "NOASSERTION"))
    bare = r"(?i)^([AL]?GPL-\d\.\d)"
    full = lambda x: F.regexp_replace(F.regexp_replace(x, bare + r"\+$", "$1-or-later"), bare + "$", "$1-only")
    return F.transform(F.transform(named, full), lambda x: F.coalesce(_look_up(_NAMES, F.lower(x)), x))


def find_licenses(docs: DataFrame) -> DataFrame:
    """``licenses`` (distinct, sorted) and ``sentences`` (identifiers in text order) per row of ``docs``.

    NULL, empty and licence-free texts have empty arrays. Repeated rows get equal results; other
    columns of ``docs`` are left out.
    """
    text = F.col("text").cast("string")
    none = F.array().cast("array<string>")
    rows = docs.select("doc_id", F.when(text.rlike(_HINT), _identifiers(text)).alias("found"), F.when(text.rlike("(?i)spdx-license"), tagged_licenses(text)).alias("tagged"))
    rows = rows.select("doc_id", F.coalesce("found", none).alias("sentences"), F.coalesce("tagged", none).alias("_tagged"))
    rest, found = F.concat(F.lit("|"), F.array_join("sentences", "|"), F.lit("|")), []
    for k, (parts, _) in enumerate(RULES):
        rows = rows.withColumn(f"_rest{k}", rest)
        pattern = "|".join(parts) + "|"
        found.append(F.when(F.contains(f"_rest{k}", F.lit("|" + pattern)), F.lit(RULES[k][1])))
        rest = F.replace(F.col(f"_rest{k}"), F.lit(pattern), F.lit("-|"))
    alone = F.transform(F.split(rest, r"\|"), lambda x: _look_up(ALONE, x))
    return rows.select("doc_id", F.array_sort(F.array_distinct(F.array_compact(F.concat(F.array(*found), alone, "_tagged")))).alias("licenses"), "sentences")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that each document states."""
    return find_licenses(spark.read.parquet(table_path(tables_dir, "documents")))
