"""Signature rules for licence texts, notices, tags and links.

``LICENSES`` lists each licence with a keyword that every mention of it
contains and few other texts do, the pattern of its name, and its SPDX
identifier.  A name whose forms share no such keyword has a line for each form.
``TEMPLATES`` are the wordings in which a licence is mentioned; each licence has
one rule per wording.  ``NOTICES`` are hand-written rules for sentences that
identify a licence without naming it.

Patterns are written for lower-case text; a blank stands for any run of
characters that are no word characters.
"""

from __future__ import annotations

from typing import NamedTuple


class Rule(NamedTuple):
    label: str
    keyword: str
    pattern: str
    priority: int
    confidence: float


#: (SPDX identifier, keyword, name)
LICENSES = [
    ("AFL-3.0", "academic free", "academic free license(?: (?:v|version )?3(?: 0)?)?"),
    ("AGPL-3.0", "affero", "(?:gnu )?affero general public license(?: (?:v|version )?3(?: 0)?)?"),
    ("Apache-1.1", "apache", "apache (?:software )?license (?:v|version )?1 1"),
    ("Apache-2.0", "apache", "apache (?:software )?license(?: (?:v|version )?2(?: 0)?)"),
    ("APSL-2.0", "apple public", "apple public source license"),
    ("Artistic-1.0", "artistic license", "artistic license 1(?: 0)?"),
    ("Artistic-2.0", "artistic license", "artistic license (?:v|version )?2(?: 0)?"),
    ("Beerware", "ware license", "beer ?ware license"),
    ("BSD-2-Clause", "bsd", "(?:simplified bsd|bsd 2 clause|2 clause bsd|freebsd) license"),
    ("BSD-3-Clause", "bsd", "(?:new bsd|modified bsd|bsd 3 clause|3 clause bsd|revised bsd) license"),
    ("BSD-4-Clause", "bsd", "(?:original bsd|bsd 4 clause|4 clause bsd) license"),
    ("0BSD", "bsd", "(?:zero clause bsd|0bsd|bsd zero clause) license"),
    ("BSL-1.0", "boost software", "boost software license(?: (?:v|version )?1(?: 0)?)?"),
    ("BUSL-1.1", "business source", "business source license(?: 1 1)?"),
    ("CC0-1.0", "cc0", "cc0(?: 1 0)?(?: universal)?"),
    ("CC-BY-3.0", "cc by", "cc by 3 0"),
    ("CC-BY-4.0", "cc by", "cc by 4 0"),
    ("CC-BY-SA-3.0", "cc by", "cc by sa 3 0"),
    ("CC-BY-SA-4.0", "cc by", "cc by sa(?: 4 0)?"),
    ("CC-BY-NC-4.0", "cc by", "cc by nc(?: 4 0)?"),
    ("CC-BY-ND-4.0", "cc by", "cc by nd(?: 4 0)?"),
    ("CC-BY-NC-SA-4.0", "cc by", "cc by nc sa(?: 4 0)?"),
    ("CC-BY-NC-ND-4.0", "cc by", "cc by nc nd(?: 4 0)?"),
    ("CDDL-1.0", "common development", "common development and distribution license(?: (?:v|version )?1 0)?"),
    ("CeCILL-2.1", "cecill", "cecill(?: (?:free software )?license)?(?: 2 1)?"),
    ("CPL-1.0", "common public", "common public license(?: (?:v|version )?1 0)?"),
    ("ECL-2.0", "educational community", "educational community license"),
    ("EPL-1.0", "eclipse public", "eclipse public license (?:v|version )?1 0"),
    ("EPL-2.0", "eclipse public", "eclipse public license(?: (?:v|version )?2 0)?"),
    ("EUPL-1.2", "european union public", "european union public licen[cs]e(?: (?:v|version )?1 2)?"),
    ("GFDL-1.3", "free documentation", "(?:gnu )?free documentation license(?: (?:v|version )?1 3)?"),
    ("GPL-1.0", "general public", "(?:gnu )?general public license (?:v|version )?1(?: 0)?"),
    ("GPL-2.0", "general public", "(?:gnu )?general public license (?:v|version )?2(?: 0)?"),
    ("GPL-3.0", "general public", "(?:gnu )?general public license (?:v|version )?3(?: 0)?"),
    ("ISC", "isc license", "isc license"),
    ("LGPL-2.1", "lesser general", "(?:gnu )?lesser general public license (?:v|version )?2 1"),
    ("LGPL-3.0", "lesser general", "(?:gnu )?lesser general public license(?: (?:v|version )?3(?: 0)?)?"),
    ("LGPL-2.0", "library general", "(?:gnu )?library general public license"),
    ("LPPL-1.3c", "latex project", "latex project public license"),
    ("MIT", "mit license", "mit license"),
    ("MIT", "mit x11", "mit x11 license"),
    ("MIT", "mit expat", "mit expat license"),
    ("MIT-0", "mit no attribution", "mit no attribution(?: license)?"),
    ("MPL-1.1", "mozilla", "mozilla public license (?:v|version )?1 1"),
    ("MPL-2.0", "mozilla", "mozilla public license(?: (?:v|version )?2(?: 0)?)?"),
    ("MS-PL", "microsoft public", "microsoft public license"),
    ("MS-RL", "microsoft reciprocal", "microsoft reciprocal license"),
    ("MulanPSL-2.0", "mulan", "mulan permissive software license"),
    ("NCSA", "illinois ncsa", "university of illinois ncsa open source license"),
    ("ODbL-1.0", "open database", "open database license"),
    ("OFL-1.1", "open font", "(?:sil )?open font license(?: (?:v|version )?1 1)?"),
    ("OSL-3.0", "open software license", "open software license(?: (?:v|version )?3 0)?"),
    ("PHP-3.01", "php license", "php license"),
    ("PostgreSQL", "postgresql", "postgresql license"),
    ("PSF-2.0", "python software", "python software foundation license"),
    ("QPL-1.0", "q public", "q public license"),
    ("SSPL-1.0", "server side", "server side public license"),
    ("Unlicense", "unlicense", "unlicense"),
    ("UPL-1.0", "universal permissive", "universal permissive license"),
    ("Vim", "vim license", "vim license"),
    ("WTFPL", "wtfpl", "wtfpl"),
    ("WTFPL", "do what the", "do what the fuck you want to public license"),
    ("X11", "x11", "x11 license"),
    ("Zlib", "zlib", "zlib(?: libpng)? license"),
    ("ZPL-2.1", "zope", "zope public license"),
]

#: (wording around the name, priority, confidence); the first wording that fits a place best wins.
TEMPLATES = [
    ("(?:licensed|released|distributed|available|published|provided) under (?:the )?(?:terms of )?(?:the )?{name}", 3, 0.95),
    ("(?:subject to|governed by|covered by|conditions of) (?:the )?{name}", 2, 0.9),
    ("{name}", 1, 0.7),
]

#: (label, keyword, sentence, confidence)
NOTICES = [
    ("MIT", "permission is hereby", "permission is hereby granted free of charge to any person obtaining a copy", 0.95),
    ("ISC", "permission to use", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", 0.95),
    ("BSD-3-Clause", "neither the name", "neither the names? of .{0,80}? nor the names of its contributors may be used to endorse", 0.95),
    ("BSD-2-Clause", "redistribution and use", "redistribution and use in source and binary forms with or without modification are permitted", 0.8),
    ("BSD-4-Clause", "advertising materials", "all advertising materials mentioning features or use of this software", 0.9),
    ("Unlicense", "unencumbered", "free and unencumbered software released into the public domain", 0.95),
    ("WTFPL", "do what the", "do what the fuck you want to", 0.9),
    ("Beerware", "buy me a beer", "you can buy me a beer in return", 0.9),
    ("Zlib", "provided as is", "provided as is without any express or implied warranty in no event will the authors be held liable", 0.9),
    ("public-domain", "public domain", "(?:released into|dedicated to|placed in|in) the public domain", 0.8),
    ("all-rights-reserved", "all rights", "all rights reserved", 0.6),
    ("proprietary", "proprietary and", "proprietary and confidential", 0.8),
]


def signature_rules() -> list[Rule]:
    """All rules, most specific wordings first."""
    rules = [Rule(label, keyword, sentence, 4, sure) for label, keyword, sentence, sure in NOTICES]
    for wording, priority, sure in TEMPLATES:
        rules += [Rule(label, keyword, wording.format(name=name), priority, sure) for label, keyword, name in LICENSES]
    for label in dict.fromkeys(label for label, _, _ in LICENSES):
        tag = label.lower().replace("-", " ").replace(".", " ")
        rules.append(Rule(label, "spdx", f"spdx license identifier {tag}(?: only| or later)?", 5, 1.0))
    return rules
