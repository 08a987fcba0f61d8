"""Default templates for license detection: short notices and the standard paragraphs of public licenses.

Licenses are named by their SPDX identifiers where they have one. Matching ignores case and punctuation.
"""

_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list
    of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
    notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""
_BSD_ENDORSEMENT = """
    3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
    products derived from this software without specific prior written permission."""
_GNU_HEADER = """
    is free software: you can redistribute it and/or modify it under the terms of the GNU {name} Public License as
    published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
    version."""
_GNU_LICENSES = (
    ("GPL-2.0", "General", "2"),
    ("GPL-3.0", "General", "3"),
    ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"),
    ("AGPL-3.0", "Affero General", "3"),
)
_CREATIVE_COMMONS = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)

TEMPLATES: tuple[tuple[str, str], ...] = (
    ("All-Rights-Reserved", "All rights reserved"),
    ("MIT", "the MIT License"),
    ("MIT", "SPDX-License-Identifier: MIT"),
    (
        "MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
        and to permit persons to whom the Software is furnished to do so, subject to the following conditions:""",
    ),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License 2.0"),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    (
        "Apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
    ),
    ("BSD-2-Clause", "BSD 2-Clause"),
    ("BSD-2-Clause", _BSD_CONDITIONS),
    ("BSD-3-Clause", "BSD 3-Clause"),
    ("BSD-3-Clause", _BSD_CONDITIONS + _BSD_ENDORSEMENT),
    ("ISC", "the ISC License"),
    (
        "ISC",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    ("MPL-2.0", "Mozilla Public License, v. 2.0"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("CC0-1.0", "CC0 1.0"),
    *(
        (spdx, f"GNU {name} Public License, version {version}")
        for spdx, name, version in _GNU_LICENSES
    ),
    *(
        (spdx, f"GNU {name} Public License v{version}")
        for spdx, name, version in _GNU_LICENSES
    ),
    *((spdx, f"SPDX-License-Identifier: {spdx}") for spdx, _, _ in _GNU_LICENSES),
    *(
        (spdx, _GNU_HEADER.format(name=name, version=version))
        for spdx, name, version in _GNU_LICENSES
    ),
    *(
        (f"CC-{terms}-{major}.0", f"CC {terms} {major}.0")
        for terms, _ in _CREATIVE_COMMONS
        for major in (3, 4)
    ),
    *(
        (f"CC-{terms}-4.0", f"Creative Commons {name} 4.0")
        for terms, name in _CREATIVE_COMMONS
    ),
)
