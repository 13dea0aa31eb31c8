"""Texts by which documents name their license: standard headers and usual short forms.

Licenses have their SPDX identifiers without suffixes; ``BSD`` is what all BSD licenses have in common.
Every text has at least five words, for shorter ones are not told from chance.
"""

from __future__ import annotations

import re

HEADERS = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("MIT", "Released under the MIT License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("BSD-3-Clause", "may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies."),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted. "
             "The software is provided as is"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
)
GNU_HEADER = ("This program is free software; you can redistribute it and/or modify it under the terms of the {name} as published by "
              "the Free Software Foundation; either version {version} of the License, or (at your option) any later version.")
GNU_ONLY = "under the terms of the {name} version {version} as published by the Free Software Foundation"
GNU = (
    ("GPL", "GNU General Public License", ("1.0", "2.0", "3.0")),
    ("LGPL", "GNU Library General Public License", ("2.0",)),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3.0")),
    ("AGPL", "GNU Affero General Public License", ("3.0",)),
)
#: Names as they follow "under the".
NAMED = (
    ("MIT", ("MIT License",)),
    ("ISC", ("ISC License",)),
    ("0BSD", ("Zero-Clause BSD License", "0BSD License")),
    ("BSD", ("BSD License",)),
    ("BSD-2-Clause", ("BSD 2-Clause", "2-Clause BSD", "Simplified BSD License")),
    ("BSD-3-Clause", ("BSD 3-Clause", "3-Clause BSD", "New BSD License", "Modified BSD License")),
    ("Apache-1.1", ("Apache License 1.1", "Apache License, Version 1.1", "Apache 1.1")),
    ("Apache-2.0", ("Apache License 2.0", "Apache License, Version 2.0", "Apache 2.0", "Apache License v2.0")),
    ("MPL-1.1", ("Mozilla Public License 1.1", "Mozilla Public License, version 1.1", "MPL 1.1")),
    ("MPL-2.0", ("Mozilla Public License 2.0", "Mozilla Public License, version 2.0", "MPL 2.0")),
    ("EPL-1.0", ("Eclipse Public License 1.0", "Eclipse Public License, version 1.0", "Eclipse Public License v1.0")),
    ("EPL-2.0", ("Eclipse Public License 2.0", "Eclipse Public License, version 2.0", "Eclipse Public License v2.0")),
    ("BSL-1.0", ("Boost Software License 1.0", "Boost Software License, version 1.0")),
    ("CC0-1.0", ("Creative Commons Zero 1.0", "Creative Commons CC0 1.0", "CC0 1.0")),
)
LEADS = ("under the", "under", "under a", "terms of the")
#: Put before forms that are too short without.
VERBS = ("licensed", "released", "distributed", "available", "published", "provided")
CREATIVE_COMMONS = (
    ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"), ("BY-ND", "Attribution-NoDerivs"),
    ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivs"),
)


def _led(name: str) -> list[str]:
    """The name after each lead, with a verb where that has fewer than five words."""
    out = []
    for text in (f"{lead} {name}" for lead in LEADS):
        out += [text] if len(re.findall("[A-Za-z0-9]+", text)) >= 5 else [f"{verb} {text}" for verb in VERBS]
    return [text for text in out if len(re.findall("[A-Za-z0-9]+", text)) >= 5]


def _all_notices() -> tuple[tuple[str, str], ...]:
    found = list(HEADERS)
    for short, name, versions in GNU:
        for full in versions:
            version = full.removesuffix(".0")
            found += [(f"{short}-{full}", text.format(name=name, version=version)) for text in (GNU_HEADER, GNU_ONLY)]
            names = [name, f"GNU {short}", short]
            forms = [f"{n} {v}{version}" for n in names for v in ("version ", "v", "v. ", "")] + [f"{short}v{version}", f"GNU {short}v{version}"]
            found += [(f"{short}-{full}", text) for form in forms for text in _led(form)]
            found.append((f"{short}-{full}", f"{name}, version {version}"))
    found += [(license, text) for license, names in NAMED for name in names for text in _led(name)]
    for code, name in CREATIVE_COMMONS:
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            forms = (f"Creative Commons {name} {version}", f"Creative Commons {name} License {version}", f"CC {code} {version}")
            found += [(f"CC-{code}-{version}", text) for form in forms for text in _led(form)]
    return tuple(dict.fromkeys(found))


NOTICES = _all_notices()
