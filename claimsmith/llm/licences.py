"""Finds texts that are a known licence or licence notice.

Copies of a licence differ in case, punctuation, line breaks, copyright lines
and a few spellings.  Once these are made alike, a whole text or a whole line
is looked up by its digest.
"""

from __future__ import annotations

import re
from importlib import resources
from itertools import count, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spellings that mean the same in licences, after punctuation is gone.
SPELLINGS = {
    "licence": "license",
    "licences": "licenses",
    "licenced": "licensed",
    "sub license": "sublicense",
    "non commercial": "noncommercial",
    "copyright owner": "copyright holder",
    "copyright owners": "copyright holders",
    "merchantibility": "merchantability",
    "acknowledgement": "acknowledgment",
    "per cent": "percent",
    "whilst": "while",
    "favour": "favor",
    "version 2 0": "version 2",
    "version 3 0": "version 3",
    "https": "http",
}

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN
THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies. """

_ZERO_BSD = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted. """

_AS_IS = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY
SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH
THE USE OR PERFORMANCE OF THIS SOFTWARE."""

#: Licences without a file in ``licence_texts``.
_SHORT = [("MIT", _MIT), ("ISC", _ISC + _AS_IS), ("0BSD", _ZERO_BSD + _AS_IS)]

#: Headings that a licence's text may carry or lack.
_TITLES = {
    "MIT": ["MIT License", "Expat License"],
    "ISC": ["ISC License"],
    "0BSD": ["BSD Zero Clause License", "Zero-Clause BSD", "Zero-Clause BSD License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "BSD License", 'BSD 2-Clause "Simplified" License'],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License", "BSD License", 'BSD 3-Clause "New" or "Revised" License'],
    "Zlib": ["zlib License"],
    "Unlicense": ["The Unlicense", "Unlicense"],
}

#: What notices call a licence.
_NAMES = {
    "MIT": ["MIT License", "MIT"],
    "ISC": ["ISC License"],
    "0BSD": ["Zero-Clause BSD License", "BSD Zero Clause License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License"],
    "Apache-2.0": ["Apache License, Version 2.0", 'Apache License, Version 2.0 (the "License")', "Apache License 2.0", "Apache 2.0 License", "Apache 2.0"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0"],
    "MPL-1.1": ["Mozilla Public License, Version 1.1", "Mozilla Public License 1.1", "MPL 1.1"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License 2.0", "MPL 2.0"],
    "OFL-1.1": ["SIL Open Font License, Version 1.1", "SIL Open Font License 1.1"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal"],
    "Zlib": ["zlib License"],
    "Unlicense": ["Unlicense"],
}
for _short, _long, _versions in [
    ("GPL", "GNU General Public License", ("1.0", "2.0", "3.0")),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3.0")),
    ("AGPL", "GNU Affero General Public License", ("3.0",)),
    ("GFDL", "GNU Free Documentation License", ("1.2", "1.3")),
]:
    for _v in _versions:
        _n = _v.removesuffix(".0")
        _NAMES[f"{_short}-{_v}"] = [f"{_long}, version {_n}", f"{_long} v{_v}", f"{_long} v{_n}", f"{_short} v{_n}", f"{_short}v{_n}", f"{_short}-{_v}"]
for _short, _long in [
    ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
]:
    _NAMES[f"CC-{_short}-4.0"] = [f"CC {_short} 4.0", f"Creative Commons {_long} 4.0 International License", f"Creative Commons {_long} 4.0 International", f"Creative Commons {_long} 4.0 License"]

_SUBJECTS = ["", *(f"This {x} is " for x in ("work", "software", "project", "program", "library", "file", "code", "document"))]
_GRANTS = ["licensed under ", "released under ", "distributed under ", "available under "]


def _forms(licence: str, text: str) -> set[str]:
    """A licence's text as it is copied: with or without its appendix and
    heading, with numbers for bullets, and with an older postal address."""
    found = {text}
    for end in (r"END OF TERMS AND CONDITIONS", r"\n[^\n\w]*(Appendix: )?How to Apply These Terms", r"\n *APPENDIX: How", r"\nADDENDUM: How", r"\nExhibit A -"):
        found |= {text[: m.start()] for m in re.finditer(end, text, re.I)}
    number = count(1)
    found.add(re.sub(r"(?m)^\s*\* ", lambda _: f"\n{next(number)}. ", text))
    found |= {re.sub(r"51 Franklin St(reet)?,\s+Fifth\s+Floor,\s+Boston,?\s+MA\s+02110-1301", "59 Temple Place, Suite 330, Boston, MA 02111-1307", x) for x in found}
    titles = _TITLES.get(licence, [])
    bare = {x.removeprefix(t).lstrip() for x in found for t in titles if x.startswith(t)} or found
    return found | bare | {f"{t}\n\n{x}" for t in titles for x in bare}


def known_licences() -> list[tuple[str, str]]:
    """Names and texts of common licences, and the lines that refer to them."""
    files = [x for x in resources.files(__package__).joinpath("licence_texts").iterdir() if x.name.endswith(".txt")]
    texts = _SHORT + [(x.name.removesuffix(".txt"), x.read_text("utf-8")) for x in files]
    whole = [(name, form) for name, text in texts for form in _forms(name, text)]
    notices = [
        (licence, subject + grant + the + name)
        for licence, names in _NAMES.items()
        for subject, grant, the, name in product(_SUBJECTS, _GRANTS, ("", "the "), names)
    ]
    tags = [(x, f"SPDX-License-Identifier: {x}{end}") for x in {*_NAMES, *(name for name, _ in texts)} for end in ("", "-only", "-or-later")]
    return whole + notices + tags


# Lines that name the holder of the rights; other lines may start with the word too.
_RIGHTS = (
    r"(?im)^[^\p{L}\n]*((copyright\b|©|\(c\))(?=[^\n]*(\d{4}|\(c\)|©|[<\[{]))"
    r"|(?-i:Copyright|©|\([cC]\)) +(by +)?(?!notice|holder|owner|licen|law|statement)(?-i:\p{Lu}\p{Ll}+ \p{Lu})|all rights reserved)[^\n]*$"
)
# Licences name the holder in these places.
_HOLDER = r" (neither the names? of|software is provided by|in no event shall) .{1,150}? (nor the names of (?:its|their) contributors|as is|be liable) "
_TITLE = r"^ (?:the )?((?:\w+ ){1,4}license )(?:(?:mit|isc|expat) )?"


def canonical(text: Column) -> Column:
    """The text without copyright lines, case, punctuation and spelling
    variants, with a plain title and no holder's name."""
    text = F.regexp_replace(text, _RIGHTS, " ")
    text = F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), F.lit(" "))
    for variant, standard in SPELLINGS.items():
        text = F.replace(text, F.lit(f" {variant} "), F.lit(f" {standard} "))
    return F.trim(F.regexp_replace(F.regexp_replace(text, _HOLDER, " $1 holder $2 "), _TITLE, " $1"))


def find_licences(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """The licences that every document states.

    ``known`` holds licence names and texts (``licence``, ``licence_text``)
    and defaults to ``known_licences``; it is joined by digest, by broadcast if
    Spark finds it small.  Returns for each row of ``docs`` its ``doc_id``, the
    ``licence`` that its whole text is (null if none) and ``notices``, the
    sorted distinct licences that whole lines of it are.  A null text states
    none; other columns are ignored; an empty table gives an empty result.
    """
    if known is None:
        known = docs.sparkSession.createDataFrame(known_licences(), "licence string, licence_text string")
    digest = lambda text: F.sha2(canonical(text), 256)
    known = known.select("licence", digest(F.col("licence_text")).alias("digest")).groupBy("digest").agg(F.min("licence").alias("known_licence"))
    text = F.coalesce("text", F.lit(""))
    row = F.xxhash64("doc_id", text)
    lines = docs.select(row.alias("row"), F.explode(F.array_distinct(F.split(text, "\n"))).alias("line")).where(r"line rlike '\\p{L}'")
    stated = (
        lines.select("row", digest(F.col("line")).alias("digest"))
        .join(known, "digest")
        .groupBy("row")
        .agg(F.sort_array(F.collect_set("known_licence")).alias("notices"))
    )
    return (
        docs.select("doc_id", row.alias("row"), digest(text).alias("digest"))
        .join(known, "digest", "left")
        .join(stated, "row", "left")
        .select("doc_id", F.col("known_licence").alias("licence"), F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))
    )
