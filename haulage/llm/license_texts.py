"""Licence templates: notice phrases for each licence name, and the licences' own paragraphs.

Licences that differ from a listed one in a few words need templates of their own, or their texts
would count as the listed one.
"""

PHRASES = ("Licensed under {}", "Released under {}", "Distributed under {}",
           "Available under {}", "This work is licensed under {}",
           "This project is licensed under {}")

CREATIVE_COMMONS = {"BY": "Attribution", "BY-NC": "Attribution-NonCommercial", "BY-SA": "Attribution-ShareAlike",
                    "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}

#: The GNU licences by version, with their abbreviations.
GNU = {"AGPL-3.0": ("GNU Affero General Public License", "AGPL", "3"),
       "GPL-2.0": ("GNU General Public License", "GPL", "2"), "GPL-3.0": ("GNU General Public License", "GPL", "3"),
       "LGPL-2.1": ("GNU Lesser General Public License", "LGPL", "2.1"),
       "LGPL-3.0": ("GNU Lesser General Public License", "LGPL", "3")}

NAMES = {
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache License 2.0"),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "CC0-1.0": ("CC0 1.0", "the CC0 1.0 Universal Public Domain Dedication"),
    "ISC": ("the ISC License",),
    "MIT": ("the MIT License",),
    "MPL-2.0": ("the Mozilla Public License, version 2.0",),
} | {licence: (f"the {name}, version {version}", f"the {name} v{version}", f"the {name} v{version}.0",
               f"the GNU {short} v{version}", f"{short}v{version}", licence)
     for licence, (name, short, version) in GNU.items()
} | {f"CC-{code}-4.0": (f"CC {code} 4.0", f"a Creative Commons {name} 4.0 International License")
     for code, name in CREATIVE_COMMONS.items()}

#: Words of a name that a notice can do without.
OPTIONAL = frozenset(("a", "the", "version", "international"))

_BSD_START = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met: 1. Redistributions of source code must retain the "
    "above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in "
    "binary form must reproduce the above copyright notice, this list of conditions and the following "
    "disclaimer in the documentation and/or other materials provided with the distribution.")
_BSD_NAMES = (
    "Neither the name of the copyright holder nor the names of its contributors may be used "
    "to endorse or promote products derived from this software without specific prior "
    "written permission.")
_BSD_END = (
    "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED "
    "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A "
    "PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR "
    "ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED "
    "TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) "
    "HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING "
    "NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE "
    "POSSIBILITY OF SUCH DAMAGE.")

PARAGRAPHS = {
    "AGPL-3.0": (
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU Affero General Public License as published by the Free Software Foundation, "
        "either version 3 of the License, or (at your option) any later version.",),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this "
        "file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",),
    "BSD-2-Clause": (_BSD_START, f"{_BSD_START} {_BSD_END}"),
    "BSD-3-Clause": (_BSD_NAMES, f"{_BSD_START} 3. {_BSD_NAMES}", f"{_BSD_START} 3. {_BSD_NAMES} {_BSD_END}"),
    "CC0-1.0": (
        "To the extent possible under law, the author has waived all copyright and related or "
        "neighboring rights to this work.",
        "To the greatest extent permitted by, but not in contravention of, applicable law, Affirmer "
        "hereby overtly, fully, permanently, irrevocably and unconditionally waives, abandons, and "
        "surrenders all of Affirmer's Copyright and Related Rights and associated claims and causes of "
        "action, whether now known or unknown",),
    "GPL-2.0": (
        "This program is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation; either "
        "version 2 of the License, or (at your option) any later version.",),
    "GPL-3.0": (
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation, either "
        "version 3 of the License, or (at your option) any later version.",),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",),
    "LGPL-2.1": (
        "This library is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU Lesser General Public License as published by the Free Software Foundation; "
        "either version 2.1 of the License, or (at your option) any later version.",),
    "LGPL-3.0": (
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU Lesser General Public License as published by the Free Software Foundation, "
        "either version 3 of the License, or (at your option) any later version.",
        "This version of the GNU Lesser General Public License incorporates the terms and conditions "
        "of version 3 of the GNU General Public License, supplemented by the additional permissions "
        "listed below.",),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the \"Software\"), to deal in the Software "
        "without restriction, including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions:",),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If "
        "a copy of the MPL was not distributed with this file, You can obtain one at "
        "http://mozilla.org/MPL/2.0/.",),
} | {f"CC-{code}-4.0": (
        "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms "
        f"and conditions of this Creative Commons {name} 4.0 International Public License (\"Public License\").",)
     for code, name in CREATIVE_COMMONS.items()}


def names_in_notices() -> dict[str, tuple[str, str]]:
    """Every notice that names a licence, with the licence and the name as it is written there."""
    found = {phrase.format(name): (licence, name) for licence, names in NAMES.items()
             for name in names for phrase in PHRASES}
    return found | {f"SPDX-License-Identifier: {licence}": (licence, licence) for licence in NAMES}


def templates() -> list[tuple[str, str]]:
    """(licence, text) of every template."""
    return [(licence, notice) for notice, (licence, _) in names_in_notices().items()] + [
        (licence, text) for licence, texts in PARAGRAPHS.items() for text in texts]
