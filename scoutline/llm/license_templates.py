"""Text templates for detecting common licences.

Templates cover the licences' public names, standard notices and most distinctive passages. Labels
are lowercase SPDX identifiers, or the licence family name when no version is given.
"""

# Phrases matched as exact word sequences, mapped to their licence family.
BASE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the
    terms of the {name} as published by the Free Software Foundation, either version {version} of
    the License, or (at your option) any later version."""
_GNU_LICENSES = (
    ("gpl-2.0", "GNU General Public License", "2"),
    ("gpl-3.0", "GNU General Public License", "3"),
    ("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    ("lgpl-3.0", "GNU Lesser General Public License", "3"),
    ("agpl-3.0", "GNU Affero General Public License", "3"),
)

_BSD_TWO_CLAUSES = """Redistribution and use in source and binary forms, with or without
    modification, are permitted provided that the following conditions are met: Redistributions of
    source code must retain the above copyright notice, this list of conditions and the following
    disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list
    of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""
_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors
    may be used to endorse or promote products derived from this software without specific prior
    written permission."""

_CREATIVE_COMMONS_TERMS = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

# (label, template text) pairs. A label can have several templates.
TEMPLATES = (
    (
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software.""",
    ),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy",
    ),
    ("mit", "under the MIT License"),
    (
        "apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
        writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
        WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.""",
    ),
    ("apache-2.0", "Apache License, Version 2.0"),
    ("apache-2.0", "Apache License 2.0"),
    ("bsd-2-clause", _BSD_TWO_CLAUSES),
    ("bsd-2-clause", "BSD 2-Clause"),
    ("bsd-3-clause", f"{_BSD_TWO_CLAUSES} {_BSD_THIRD_CLAUSE}"),
    ("bsd-3-clause", "BSD 3-Clause"),
    (
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ),
    (
        "mpl-2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one""",
    ),
    ("mpl-2.0", "Mozilla Public License, Version 2.0"),
    ("mpl-2.0", "Mozilla Public License 2.0"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("cc0-1.0", "CC0 1.0"),
    *(
        (label, template.format(name=name, version=version))
        for label, name, version in _GNU_LICENSES
        for template in (_GNU_NOTICE, "{name}, version {version}", "{name} v{version}")
    ),
    *(
        (f"cc-{terms}-{version}", f"{name} {version}")
        for terms, full_name in _CREATIVE_COMMONS_TERMS.items()
        for name in (f"CC {terms}", f"Creative Commons {full_name}")
        for version in ("3.0", "4.0")
    ),
)
TEMPLATES += tuple(
    (label, f"SPDX-License-Identifier: {label}") for label in dict(TEMPLATES)
)
