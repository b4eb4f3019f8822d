"""Default licence templates for ``scan_licenses``."""

from typing import NamedTuple


class Template(NamedTuple):
    """Reference text for a licence: either a notice that names it or its terms."""

    license: str
    text: str


# Maps each SPDX identifier to the names used for that licence in notices.
_NAMES = {
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"],
    "MPL-2.0": ["Mozilla Public License, v. 2.0", "Mozilla Public License 2.0"],
    "BSD-2-Clause": ["2-Clause BSD License"],
    "BSD-3-Clause": ["3-Clause BSD License"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU GPL, version 2", "GPLv2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU GPL, version 3", "GPLv3"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3"],
    "CC0-1.0": ["Creative Commons Zero"],
    "EPL-1.0": ["Eclipse Public License v1.0", "Eclipse Public License 1.0"],
    "EPL-2.0": ["Eclipse Public License v2.0", "Eclipse Public License 2.0"],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    "Artistic-2.0": ["Artistic License 2.0"],
    "Zlib": ["zlib License"],
}

# Creative Commons licence variants, condition names and versions.
_CC_KINDS = ["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"]
_CC_CONDITIONS = {
    "BY": "Attribution",
    "SA": "ShareAlike",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
}
_CC_VERSIONS = ["2.0", "2.5", "3.0", "4.0"]


def _creative_commons_templates(variant: str, version: str) -> list[Template]:
    """Build templates that match a Creative Commons licence by SPDX identifier, name or URL."""
    conditions = (
        _CC_CONDITIONS if version == "4.0" else _CC_CONDITIONS | {"ND": "NoDerivs"}
    )
    spdx = f"CC-{variant}-{version}"
    name = "-".join(conditions[code] for code in variant.split("-"))
    notices = [
        f"Licensed under {spdx}",
        f"Licensed under Creative Commons {name} {version}",
        f"SPDX-License-Identifier: {spdx}",
        f"creativecommons.org/licenses/{variant}/{version}",
    ]
    return [Template(spdx, notice) for notice in notices]


# Published licence terms that are short enough to be pasted into a file, and standard file headers.
_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software."""
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""
_BSD_TWO_CLAUSES = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
purpose, commercial or non-commercial, and by any means."""
_MPL_HEADER = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
_GNU_HEADER = """you can redistribute it and/or modify it under the terms of the {} as published by the Free Software
Foundation, either {} of the License, or (at your option) any later version."""

TEMPLATES = (
    *(
        Template(spdx, f"Licensed under {name}")
        for spdx, names in _NAMES.items()
        for name in (spdx, *names)
    ),
    *(Template(spdx, f"SPDX-License-Identifier: {spdx}") for spdx in _NAMES),
    *(
        Template(spdx, _GNU_HEADER.format(*names[0].split(", ")))
        for spdx, names in _NAMES.items()
        if "GPL" in spdx
    ),
    *(
        template
        for variant in _CC_KINDS
        for version in _CC_VERSIONS
        for template in _creative_commons_templates(variant, version)
    ),
    Template("MIT", _MIT_GRANT),
    Template("ISC", _ISC_GRANT),
    Template("BSD-2-Clause", _BSD_TWO_CLAUSES),
    Template("BSD-3-Clause", f"{_BSD_TWO_CLAUSES} {_BSD_THIRD_CLAUSE}"),
    Template("Unlicense", _UNLICENSE),
    Template("MPL-2.0", _MPL_HEADER),
    Template("All-Rights-Reserved", "All rights reserved."),
)
