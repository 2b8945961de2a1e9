"""Text templates for detecting common licences. Labels are lowercase SPDX identifiers.

Matching ignores case, punctuation and layout. Lines naming the copyright holder are omitted.
"""

# Maps a licence name to its family label.
NAMES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions: The above copyright notice and this
permission notice shall be included in all copies or substantial portions of the Software.
"""
_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all
copies.
"""
_APACHE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.
"""
_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the above
copyright notice, this list of conditions and the following disclaimer. Redistributions in binary
form must reproduce the above copyright notice, this list of conditions and the following disclaimer
in the documentation and/or other materials provided with the distribution.
"""
_BSD_ENDORSEMENT = """
Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission.
"""
_MOZILLA = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
_UNLICENSE = """
This is free and unencumbered software released into the public domain. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as a
compiled binary, for any purpose, commercial or non-commercial, and by any means.
"""
_GNU = """
This program is free software: you can redistribute it and/or modify it under the terms of the
{grant}. This program is distributed in the hope that it will be useful, but
WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A
PARTICULAR PURPOSE. See the {name} for more details.
"""
_GNU_GRANTS = (
    "{name} version {version} as published by the Free Software Foundation",
    "{name} as published by the Free Software Foundation, version {version}",
    "{name} as published by the Free Software Foundation, either version {version} of the License, "
    "or (at your option) any later version",
)
_GNU_TEMPLATES = (
    *(_GNU.replace("{grant}", grant) for grant in _GNU_GRANTS),
    "{name}, version {version}",
    "{name} v{version}",
)
_GNU_LICENCES = {
    "gpl-2.0": ("GNU General Public License", "2"),
    "gpl-3.0": ("GNU General Public License", "3"),
    "lgpl-2.1": ("GNU Lesser General Public License", "2.1"),
    "lgpl-3.0": ("GNU Lesser General Public License", "3"),
    "agpl-3.0": ("GNU Affero General Public License", "3"),
}
_CREATIVE_COMMONS = {
    "cc-by": "Attribution",
    "cc-by-sa": "Attribution-ShareAlike",
    "cc-by-nd": "Attribution-NoDerivatives",
    "cc-by-nc": "Attribution-NonCommercial",
    "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "cc-by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

_LICENCE_TEMPLATES = (
    ("mit", _MIT),
    ("mit", "under the MIT License"),
    ("isc", _ISC),
    ("apache-2.0", _APACHE),
    ("apache-2.0", "Apache License, Version 2.0"),
    ("bsd-2-clause", _BSD),
    ("bsd-3-clause", _BSD + _BSD_ENDORSEMENT),
    ("mpl-2.0", _MOZILLA),
    ("mpl-2.0", "Mozilla Public License Version 2.0"),
    ("unlicense", _UNLICENSE),
    ("cc0-1.0", "CC0 1.0"),
    *(
        (label, template.format(name=name, version=version))
        for label, (name, version) in _GNU_LICENCES.items()
        for template in _GNU_TEMPLATES
    ),
    *(
        (f"{code}-4.0", f"{name} 4.0")
        for code, terms in _CREATIVE_COMMONS.items()
        for name in (code, f"Creative Commons {terms}")
    ),
)

# (label, template text) pairs.
TEMPLATES = (
    *_LICENCE_TEMPLATES,
    *(
        (label, f"SPDX-License-Identifier: {label}")
        for label in dict(_LICENCE_TEMPLATES)
    ),
    ("all-rights-reserved", "All rights reserved"),
)
