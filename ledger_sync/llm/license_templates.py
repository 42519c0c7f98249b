"""Text templates for detecting common licenses, labelled with their SPDX ids."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    license: str
    text: str


# Titles commonly used to refer to each license.
_TITLES = {
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "GPL-2.0": [
        "GNU General Public License, version 2",
        "GNU General Public License v2.0",
        "GPLv2",
    ],
    "GPL-3.0": [
        "GNU General Public License, version 3",
        "GNU General Public License v3.0",
        "GPLv3",
    ],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPLv3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPLv3"],
    "GFDL-1.3": ["GNU Free Documentation License, Version 1.3"],
    "MPL-2.0": ["Mozilla Public License, v. 2.0"],
    "EPL-2.0": ["Eclipse Public License 2.0"],
    "CC0-1.0": ["CC0 1.0"],
}

# Creative Commons conditions (abbreviation to full name), expanded below into titles for each supported version.
_CONDITIONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CREATIVE_COMMONS_TITLES = {
    f"CC-{abbreviation}-{version}": [
        f"CC {abbreviation} {version}",
        f"Creative Commons {full_name} {version}",
    ]
    for abbreviation, full_name in _CONDITIONS.items()
    for version in ("3.0", "4.0")
}

_GNU_NOTICE = (
    "free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as published"
    " by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
)

# Opening sentences of license texts and standard license notices.
_NOTICES = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction'
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "LicenseRef-BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
        " that the following conditions are met"
    ),
    "GPL-2.0": _GNU_NOTICE.format("General", "2"),
    "GPL-3.0": _GNU_NOTICE.format("General", "3"),
    "LGPL-2.1": _GNU_NOTICE.format("Lesser General", "2.1"),
    "LGPL-3.0": _GNU_NOTICE.format("Lesser General", "3"),
    "AGPL-3.0": _GNU_NOTICE.format("Affero General", "3"),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
}

TEMPLATES = (
    *(
        Template(spdx_id, text)
        for spdx_id, titles in (_TITLES | _CREATIVE_COMMONS_TITLES).items()
        for text in (*titles, f"SPDX-License-Identifier: {spdx_id}")
    ),
    *(Template(spdx_id, text) for spdx_id, text in _NOTICES.items()),
)

# Keyword prefilter. Every lowercased template matches it, so text far from any match can skip compression.
CUE_PATTERN = r"licen[cs]e|permission|redistribut|reserved|copyright|commons|software|warrant|gpl|cc0|cc[^a-z0-9]+by"

# Words that, like version numbers, distinguish otherwise similar licenses.
DISTINGUISHING_WORDS = frozenset(
    "not no non lesser library affero nc nd sa noncommercial noderivatives noderivs sharealike".split()
)
