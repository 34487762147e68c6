"""Licence notices in texts, recognised by their sentences.

Sentences are normalised and looked up among known licence sentences, however
they are wrapped, indented or commented out.  The identifiers found, in text
order, are then matched against ordered rules: a rule applies where its sentences
follow one another with no other known one between.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sentences of public licence texts and the usual notices, by identifier.  A # stands for any number, a * for a name.
#: None may hold a sentence end: what a licence says across one is listed in parts.
SENTENCES = {
    "mit-notice": ["Released under the MIT License", "Licensed under the MIT License", "This project is licensed under the MIT License",
                   "SPDX-License-Identifier: MIT"],
    "mit-grant": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
                  "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
                  "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
                  "permit persons to whom the Software is furnished to do so, subject to the following conditions"],
    "mit-condition": ["The above copyright notice and this permission notice shall be included in all copies or substantial portions "
                      "of the Software"],
    "mit-warranty": ["THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED "
                     "TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT"],
    "apache-notice": ["Licensed under the Apache License, Version #",
                      "Licensed under the Apache License, Version # (the \"License\")",
                      "The ASF licenses this file to You under the Apache License, Version # (the \"License\")",
                      "This project is licensed under the Apache License, Version #",
                      "SPDX-License-Identifier: Apache-#"],
    "apache-title": ["Apache License Version #, January #"],
    "apache-compliance": ["you may not use this file except in compliance with the License"],
    "gpl-notice": ["This work is licensed under the GNU General Public License, version #",
                   "Licensed under the GNU General Public License, version #", "SPDX-License-Identifier: GPL-#",
                   "SPDX-License-Identifier: GPL-#-only", "SPDX-License-Identifier: GPL-#-or-later"],
    "gpl-title": ["GNU General Public License Version #, # June #", "GNU General Public License Version #, June #"],
    "gpl-free": ["you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free "
                 "Software Foundation, either version # of the License, or (at your option) any later version",
                 "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free "
                 "Software Foundation"],
    "gpl-hope": ["This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY"],
    "gpl-implied": ["without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE"],
    "bsd-grant": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
                  "following conditions are met"],
    "bsd-advertising": ["All advertising materials mentioning features or use of this software must display the following "
                        "acknowledgement"],
    # A name may end in a stop, as "Inc." does, and so leave only the second half.
    "bsd-endorse": ["Neither the name of * nor the names of its contributors may be used to endorse or promote products derived from "
                    "this software without specific prior written permission",
                    "nor the names of its contributors may be used to endorse or promote products derived from this software without "
                    "specific prior written permission"],
    "bsd-warranty": ["THIS SOFTWARE IS PROVIDED BY * \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, "
                     "THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED",
                     "\"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF "
                     "MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED"],
    "bsd-2-notice": ["SPDX-License-Identifier: BSD-2-Clause"],
    "bsd-3-notice": ["SPDX-License-Identifier: BSD-3-Clause"],
    "cc-by": ["Licensed under CC BY #", "SPDX-License-Identifier: CC-BY-#", "This work is licensed under CC BY #",
              "This work is licensed under a Creative Commons Attribution # International License"],
    "cc-by-sa": ["Licensed under CC BY-SA #", "SPDX-License-Identifier: CC-BY-SA-#", "This work is licensed under CC BY-SA #",
                 "This work is licensed under a Creative Commons Attribution-ShareAlike # International License"],
    "cc-by-nc": ["Licensed under CC BY-NC #", "SPDX-License-Identifier: CC-BY-NC-#", "This work is licensed under CC BY-NC #",
                 "This work is licensed under a Creative Commons Attribution-NonCommercial # International License"],
}

#: Licence, and the sentences that state it, in order.
RULES = [
    ("MIT", ["mit-notice"]),
    ("MIT", ["mit-grant", "mit-condition", "mit-warranty"]),
    ("Apache", ["apache-notice"]),
    ("Apache", ["apache-notice", "apache-compliance"]),
    ("Apache", ["apache-title"]),
    ("GPL", ["gpl-notice"]),
    ("GPL", ["gpl-title"]),
    # Programs often put their own name into the sentences that follow.
    ("GPL", ["gpl-free"]),
    ("BSD-4-Clause", ["bsd-grant", "bsd-advertising", "bsd-endorse", "bsd-warranty"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-endorse", "bsd-warranty"]),
    ("BSD-3-Clause", ["bsd-3-notice"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-warranty"]),
    ("BSD-2-Clause", ["bsd-2-notice"]),
    ("CC-BY", ["cc-by"]),
    ("CC-BY-SA", ["cc-by-sa"]),
    ("CC-BY-NC", ["cc-by-nc"]),
]

#: A stop or colon ends a sentence unless a letter or digit follows, as in a version number, or a licence identifier.
SENTENCE_END = r"(?:[.;!?]|(?<!(?i:-identifier)):)++(?=[^\p{L}\p{N}]|$)"
#: Every known sentence has one of these; other sentences needn't be looked up.
HINT = r"(?i)licen[sc]e|permission|copyright|warrant|redistribut|advertis"
#: Indents, comment signs and list marks such as "(a)" before the words of a line.
LINE_START = r"(?m)^[^\p{L}\p{N}\n]++(?:[a-z0-9]{1,2}\)[^\p{L}\p{N}\n]++)?|^[a-z0-9]{1,2}\)[^\p{L}\p{N}\n]++"


def normalised(sentence: Column) -> Column:
    """Lower case, numbers as 0 (but for BSD's clauses), lines kept, everything else between words as one blank."""
    plain = F.regexp_replace(F.regexp_replace(F.lower(sentence), LINE_START, ""), r"(?<!bsd[ -])[0-9]++(?:\.[0-9]++)*+", "0")
    return F.regexp_replace(F.regexp_replace(plain, r"[^\p{L}0-9\n]++", " "), r"(?m) $", "")


def _pattern(sentences: list[str]) -> str:
    """Matches normalised sentences that start and end with a line; a blank line ends them too."""
    word = {"#": "0", "*": r"[^ \n]++(?:[ \n][^ \n]++){0,30}?"}
    return "(?m)^(?:" + "|".join(r"[ \n]".join(word.get(w, w) for w in re.findall(r"[a-z]+|[0-9]+|[#*]", s.lower()))
                                for s in sentences) + ")$"


def sentence_ids(text: str | Column) -> Column:
    """Identifiers of the known sentences of a text, in order.

    A sentence may be wrapped over several lines, and needs no stop before or
    after it where a line starts or ends.
    """
    likely = F.filter(F.split(text, SENTENCE_END), lambda s: s.rlike(HINT))
    known = F.lit(_pattern([t for texts in SENTENCES.values() for t in texts]))
    found = F.flatten(F.transform(likely, lambda s: F.regexp_extract_all(normalised(s), known, F.lit(0))))
    return F.transform(found, lambda s: F.coalesce(*(
        F.when(s.rlike(_pattern(texts)), F.lit(name)) for name, texts in SENTENCES.items())))


def licences(docs: DataFrame) -> DataFrame:
    """Licences that each text states: doc_id, sentences (identifiers in order), licences (names in order of the rules).

    A null text or one without known sentences has empty lists.  Equal rows give
    equal results, one per input row.
    """
    ids = F.when(F.col("text").rlike(HINT), sentence_ids("text"))
    found = docs.select("doc_id", F.coalesce(ids, F.array().cast("array<string>")).alias("sentences"))
    line = F.concat(F.lit(","), F.array_join("sentences", ","), F.lit(","))
    met = [F.when(F.contains(line, F.lit(f",{','.join(rule)},")), F.lit(name)) for name, rule in RULES]
    return found.select("doc_id", "sentences", F.array_distinct(F.array_compact(F.array(*met))).alias("licences"))
