"""Licences named or quoted in texts, recognised sentence by sentence.

Known licence sentences have identifiers; a text becomes the sequence of those
it contains, and each licence is a rule over that sequence.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Licence sentences by identifier, as the licences and usual notices word them.
SENTENCES = {
    "mit-notice": "Released under the MIT License.",
    "mit-notice-2": "Licensed under the MIT License.",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
                 "and associated documentation files (the \"Software\"), to deal in the Software without "
                 "restriction, including without limitation the rights to use, copy, modify, merge, publish, "
                 "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
                 "Software is furnished to do so, subject to the following conditions:",
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies or "
                     "substantial portions of the Software.",
    "apache-notice": "Licensed under the Apache License, Version 2.0.",
    "apache-grant": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                    "except in compliance with the License.",
    "apache-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "gpl3-notice": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-grant": "This program is free software: you can redistribute it and/or modify it under the terms of the "
                 "GNU General Public License as published by the Free Software Foundation, either version 3 of "
                 "the License, or (at your option) any later version.",
    "gpl-warranty": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; "
                    "without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
    "cc-by-notice": "Licensed under CC BY 4.0.",
    "cc-by-sa-notice": "Licensed under CC BY-SA 4.0.",
    "cc-by-nc-notice": "Licensed under CC BY-NC 4.0.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                 "provided that the following conditions are met:",
    "bsd-endorse": "Neither the name of the copyright holder nor the names of its contributors may be used to "
                   "endorse or promote products derived from this software without specific prior written "
                   "permission.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
                  "and the following disclaimer in the documentation and/or other materials provided with the "
                  "distribution.",
    "bsd-warranty": "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR "
                    "IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND "
                    "FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
                 "is hereby granted, provided that the above copyright notice and this permission notice appear in "
                 "all copies.",
    "mpl-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "gpl2-grant": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
                  "General Public License as published by the Free Software Foundation; either version 2 of the "
                  "License, or (at your option) any later version.",
    "lgpl2-grant": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
                   "Lesser General Public License as published by the Free Software Foundation; either version 2.1 of "
                   "the License, or (at your option) any later version.",
    "lgpl3-grant": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                   "Lesser General Public License as published by the Free Software Foundation, either version 3 of "
                   "the License, or (at your option) any later version.",
    "agpl3-grant": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                   "Affero General Public License as published by the Free Software Foundation, either version 3 of "
                   "the License, or (at your option) any later version.",
    "unlicense-notice": "This is free and unencumbered software released into the public domain.",
    "cc0-notice": "To the extent possible under law, the author(s) have dedicated all copyright and related and "
                  "neighboring rights to this software to the public domain worldwide.",
}
#: Per licence, sequences of sentences of which one must occur in order, with
#: others between them. Identifiers in one string must follow each other directly.
RULES = {
    "MIT": [["mit-notice"], ["mit-notice-2"], ["mit-grant", "mit-condition"]],
    "Apache-2.0": [["apache-notice"], ["apache-grant", "apache-copy"]],
    "GPL-3.0": [["gpl3-notice"], ["gpl-grant", "gpl-warranty"]],
    "CC-BY-4.0": [["cc-by-notice"]],
    "CC-BY-SA-4.0": [["cc-by-sa-notice"]],
    "CC-BY-NC-4.0": [["cc-by-nc-notice"]],
    "BSD-3-Clause": [["bsd-grant", "bsd-endorse"]],
    "BSD-2-Clause": [["bsd-grant", "bsd-binary bsd-warranty"]],
    "ISC": [["isc-grant"]],
    "MPL-2.0": [["mpl-notice"]],
    "GPL-2.0": [["gpl2-grant"]],
    "LGPL-2.1": [["lgpl2-grant"]],
    "LGPL-3.0": [["lgpl3-grant"]],
    "AGPL-3.0": [["agpl3-grant"]],
    "Unlicense": [["unlicense-notice"]],
    "CC0-1.0": [["cc0-notice"]],
}
# Source files often name their licence in one line, by its SPDX identifier.
for _licence, _rules in RULES.items():
    for _form in ("", "-only", "-or-later") if "GPL" in _licence else ("",):
        SENTENCES[f"spdx-{_licence}{_form}"] = f"SPDX-License-Identifier: {_licence}{_form}"
        _rules.append([f"spdx-{_licence}{_form}"])
#: Every known sentence holds one of these, so other texts need no splitting.
ANCHORS = ("licen", "permission", "warranty", "redistribut", "public domain")


def normalised(text: Column) -> Column:
    """Lower-case letters and digits. Stops before white space and line breaks
    are line breaks, anything else between words is a space, so that comment
    signs and indents don't matter."""
    stops = F.regexp_replace(F.lower(text), r"[.!?:](?=\s|$)|\r", "\n")
    return F.regexp_replace(stops, r"[^a-z0-9\n]+", " ")


def _known() -> dict[str, str]:
    """Identifiers by the known sentences' words, longer sentences first."""
    words = {" ".join(re.findall("[a-z0-9]+", s.lower())): name for name, s in SENTENCES.items()}
    return dict(sorted(words.items(), key=lambda known: -len(known[0])))


def scan_licences(texts: DataFrame) -> DataFrame:
    """The rows with two more columns: ``licence_sentences``, identifiers of
    the known sentences in order, and ``licences``, those whose rule matches.
    A sentence starts and ends at a stop or line break and may be wrapped.
    Both are empty for null texts. Existing columns of these names are replaced.

    Everything is computed within the row, so nothing is shuffled and neither
    repeated rows nor a very common licence matter."""
    known = F.create_map(*[F.lit(x) for pair in _known().items() for x in pair])
    lower = F.lower("text")
    hinted = F.lit(False)
    for anchor in ANCHORS:
        hinted = hinted | lower.contains(anchor)
    sentence = "|".join(_known()).replace(" ", r"[ \n]+")
    found = F.transform(F.regexp_extract_all(normalised(F.col("text")), F.lit(rf"(?:^|\n) ?({sentence})(?= ?(?:\n|$))")),
                        lambda s: known[F.regexp_replace(s, r"[ \n]+", " ")])
    none = F.array().cast("array<string>")
    rows = texts.withColumn("licence_sentences", F.coalesce(F.when(hinted, found), none))
    sequence = F.concat(F.lit(" "), F.array_join("licence_sentences", " "), F.lit(" "))
    matches = [F.when(sequence.rlike("|".join(" " + " (.* )?".join(rule) + " " for rule in rules)), licence)
               for licence, rules in RULES.items()]
    return rows.withColumn("licences", F.when(
        F.size("licence_sentences") > 0, F.array_compact(F.array(*matches))).otherwise(none))
