"""License notice templates and their SPDX identifiers."""

from typing import NamedTuple


class Template(NamedTuple):
    license: str
    text: str


# Standard grant and header text prescribed by each license.
_HEADERS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
        and associated documentation files (the "Software"), to deal in the Software without restriction,
        including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense,
        and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,
        subject to the following conditions: The above copyright notice and this permission notice shall be
        included in all copies or substantial portions of the Software.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without
        fee is hereby granted, provided that the above copyright notice and this permission notice appear in
        all copies.""",
    "BSD-2-Clause": """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: Redistributions of source code must retain
        the above copyright notice, this list of conditions and the following disclaimer. Redistributions in
        binary form must reproduce the above copyright notice, this list of conditions and the following
        disclaimer in the documentation and/or other materials provided with the distribution.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
}
_HEADERS[
    "BSD-3-Clause"
] = f"""{_HEADERS["BSD-2-Clause"]} Neither the name of the copyright holder nor the
    names of its contributors may be used to endorse or promote products derived from this software without
    specific prior written permission."""

# GNU license names and versions, and their shared header template.
_GNU_LICENSES = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}
_GNU_HEADER = """is free software: you can redistribute it and/or modify it under the terms of the {} as
    published by the Free Software Foundation, either version {} of the License, or (at your option) any
    later version."""

# Creative Commons license codes mapped to their full names.
_CREATIVE_COMMONS_LICENSES = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# License names as they appear after "licensed under" in a one-line notice.
_LICENSE_NAMES = [
    ("MIT", "the MIT License"),
    ("ISC", "the ISC License"),
    ("BSD-2-Clause", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "the BSD 3-Clause License"),
    ("Apache-2.0", "the Apache License, Version 2.0"),
    ("MPL-2.0", "the Mozilla Public License, Version 2.0"),
    ("CC0-1.0", "CC0 1.0"),
    *[
        (spdx_id, f"the {name}, version {version}")
        for spdx_id, (name, version) in _GNU_LICENSES.items()
    ],
    *[
        (f"CC-{code}-{version}", f"{name_variant} {version}")
        for code, name in _CREATIVE_COMMONS_LICENSES.items()
        for version in ("3.0", "4.0")
        for name_variant in (f"CC {code}", f"a Creative Commons {name}")
    ],
]

TEMPLATES = (
    *[Template(spdx_id, text) for spdx_id, text in _HEADERS.items()],
    *[
        Template(f"{spdx_id}-or-later", _GNU_HEADER.format(*name_version))
        for spdx_id, name_version in _GNU_LICENSES.items()
    ],
    *[Template(spdx_id, f"Licensed under {name}") for spdx_id, name in _LICENSE_NAMES],
    *[
        Template(spdx_id, f"SPDX-License-Identifier: {spdx_id}")
        for spdx_id in dict(_LICENSE_NAMES)
    ],
)
