"""Text templates for licence detection, keyed by SPDX identifier."""

# The names that notices use for each licence.
LICENSE_NAMES = {
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "AGPL v3"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache 2.0 License"),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": ("BSD 3-Clause License",),
    "CC-BY-4.0": (
        "CC BY 4.0",
        "Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "CC BY-NC 4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-ND-4.0": (
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC0-1.0": ("CC0 1.0 Universal Public Domain Dedication",),
    "EPL-2.0": ("Eclipse Public License 2.0",),
    "GPL-2.0": ("GNU General Public License, version 2", "GPL v2"),
    "GPL-3.0": ("GNU General Public License, version 3", "GPL v3"),
    "ISC": ("ISC License",),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1",),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "LGPL v3"),
    "MIT": ("MIT License",),
    "MPL-2.0": ("Mozilla Public License, version 2.0",),
}

# Common formats for one-line licence notices.
NOTICE_TEMPLATES = (
    "{name}",
    "Licensed under {name}",
    "Released under the {name}",
    "This work is licensed under the {name}",
    "Distributed under the terms of the {name}",
    "SPDX-License-Identifier: {id}",
)

# "All rights reserved" grants nothing, so it only applies when a file declares no licence.
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
# Fallback for a licence file that matches no template.
UNKNOWN_LICENSE = "NOASSERTION"

# Grant clauses, taken from the licence texts or their recommended file headers.
_GNU_GRANT_TEMPLATE = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public
License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later
version."""
_BSD_GRANT_TEXT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution. {} This software is provided by the copyright holders and contributors "as is" and any express or implied
warranties, including, but not limited to, the implied warranties of merchantability and fitness for a particular
purpose are disclaimed. In no event shall the copyright holder or contributors be liable for any direct, indirect,
incidental, special, exemplary, or consequential damages (including, but not limited to, procurement of substitute goods
or services; loss of use, data, or profits; or business interruption) however caused and on any theory of liability."""
LICENSE_GRANTS = {
    "AGPL-3.0": _GNU_GRANT_TEMPLATE.format("Affero General", 3),
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
        in compliance with the License. You may obtain a copy of the License at""",
    "BSD-2-Clause": _BSD_GRANT_TEXT.format(""),
    "BSD-3-Clause": _BSD_GRANT_TEXT.format(
        """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
        products derived from this software without specific prior written permission."""
    ),
    "GPL-2.0": _GNU_GRANT_TEMPLATE.format("General", 2),
    "GPL-3.0": _GNU_GRANT_TEMPLATE.format("General", 3),
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "LGPL-2.1": _GNU_GRANT_TEMPLATE.format("Lesser General", 2.1),
    "LGPL-3.0": _GNU_GRANT_TEMPLATE.format("Lesser General", 3),
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions:""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
        MPL was not distributed with this file, You can obtain one at""",
    ALL_RIGHTS_RESERVED: "All rights reserved.",
}

LICENSE_TEMPLATES = sorted(
    {
        (spdx_id, notice.format(name=name, id=spdx_id))
        for spdx_id, names in LICENSE_NAMES.items()
        for name in names
        for notice in NOTICE_TEMPLATES
    }
    | LICENSE_GRANTS.items()
)
