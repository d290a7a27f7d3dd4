"""Templates for license detection: short notices, file headers and license texts."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A reference text for a license, named by its SPDX identifier where one exists."""

    license: str
    category: str
    text: str


# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "restricted_use",
    "proprietary",
)

_GPL = "the GNU General Public License"
_CC = "Creative Commons Attribution"
# Maps each license to its category, followed by the names used for it in notices.
_LICENSES = {
    "CC0-1.0": ("public_domain", "CC0 1.0", "the CC0 license"),
    "Unlicense": ("public_domain", "the Unlicense"),
    "Apache-2.0": (
        "permissive",
        "the Apache License, Version 2.0",
        "the Apache License 2.0",
    ),
    "BSD-2-Clause": (
        "permissive",
        "the BSD 2-Clause License",
        "the Simplified BSD License",
    ),
    "BSD-3-Clause": ("permissive", "the BSD 3-Clause License", "the New BSD License"),
    "CC-BY-4.0": ("permissive", "CC BY 4.0", f"a {_CC} 4.0"),
    "ISC": ("permissive", "the ISC License"),
    "MIT": ("permissive", "the MIT License"),
    "AGPL-3.0": ("copyleft", "the GNU Affero General Public License"),
    "CC-BY-SA-4.0": ("copyleft", "CC BY-SA 4.0", f"a {_CC}-ShareAlike 4.0"),
    "GPL": ("copyleft", _GPL),
    "GPL-2.0": ("copyleft", f"{_GPL}, version 2", "the GPLv2"),
    "GPL-3.0": ("copyleft", f"{_GPL}, version 3", "the GPLv3"),
    "LGPL": ("copyleft", "the GNU Lesser General Public License"),
    "MPL-2.0": (
        "copyleft",
        "the Mozilla Public License, v. 2.0",
        "the Mozilla Public License 2.0",
    ),
    "CC-BY-NC-4.0": ("restricted_use", "CC BY-NC 4.0", f"a {_CC}-NonCommercial 4.0"),
    "CC-BY-NC-ND-4.0": ("restricted_use", "CC BY-NC-ND 4.0"),
    "CC-BY-NC-SA-4.0": ("restricted_use", "CC BY-NC-SA 4.0"),
    "CC-BY-ND-4.0": ("restricted_use", "CC BY-ND 4.0", f"a {_CC}-NoDerivatives 4.0"),
    "All-Rights-Reserved": ("proprietary",),
}
_NOTICE_FORMATS = ("under {}", "the terms of {}")

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met: 1. Redistributions of
source code must retain the above copyright notice, this list of conditions and the following
disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list
of conditions and the following disclaimer in the documentation and/or other materials provided
with the distribution."""
_BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior
written permission."""
_BSD_DISCLAIMER = """This software is provided by the copyright holders and contributors "as is" and
any express or implied warranties, including, but not limited to, the implied warranties of
merchantability and fitness for a particular purpose are disclaimed."""
_GPL_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU General Public License as published by the Free Software Foundation, either version
{} of the License, or (at your option) any later version."""

# Operative license paragraphs and standard file headers.
_LICENSE_TEXTS = {
    "All-Rights-Reserved": "All rights reserved.",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
        this file except in compliance with the License. You may obtain a copy of the License""",
    "BSD-2-Clause": f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}",
    "BSD-3-Clause": f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}",
    "GPL-2.0": _GPL_HEADER.format(2),
    "GPL-3.0": _GPL_HEADER.format(3),
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software.""",
    "Unlicense": """This is free and unencumbered software released into the public domain. Anyone
        is free to copy, modify, publish, use, compile, sell, or distribute this software, either in
        source code form or as a compiled binary, for any purpose, commercial or non-commercial, and
        by any means.""",
}


def _build_template_texts(license_id: str, names: list[str]) -> list[str]:
    notices = [notice.format(name) for name in names for notice in _NOTICE_FORMATS]
    license_texts = [_LICENSE_TEXTS[license_id]] if license_id in _LICENSE_TEXTS else []
    return [f"SPDX-License-Identifier: {license_id}", *notices, *license_texts]


TEMPLATES = tuple(
    LicenseTemplate(license_id, category, text)
    for license_id, (category, *names) in _LICENSES.items()
    for text in _build_template_texts(license_id, names)
)
