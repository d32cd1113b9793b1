"""Text templates for common licenses and license notices, labelled by SPDX identifier where one exists.

Words in braces distinguish a license from similar ones, and all of them are required for a match.
"""

_BSD_CONDITIONS = """Redistribution and use in source and {binary} forms, with or without modification, are permitted
provided that the following conditions are met: {Redistributions} of source code must retain the above copyright notice,
this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""

_LICENSE_TEXTS = (
    (
        "MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, {sublicense}, and/or sell copies of the Software,
        and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial portions of the
        Software.""",
    ),
    (
        "Apache-2.0",
        """Licensed under the {Apache} License, Version {2}.0 (the "License"); you may not use this file except in
        {compliance} with the License. You may obtain a copy of the License at""",
    ),
    ("BSD-2-Clause", _BSD_CONDITIONS),
    (
        "BSD-3-Clause",
        _BSD_CONDITIONS
        + """ Neither the name of the copyright holder nor the names of its contributors may be used to {endorse} or
        promote products derived from this software without specific prior written permission.""",
    ),
    (
        "ISC",
        """Permission to use, copy, modify, and/or {distribute} this software for any purpose with or without {fee} is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    (
        "MPL-2.0",
        """This Source Code Form is subject to the terms of the {Mozilla} Public License, v. {2}.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at""",
    ),
    (
        "Unlicense",
        "This is free and {unencumbered} software released into the {public domain}.",
    ),
    ("MIT", "Released under the {MIT License}"),
    ("Apache-2.0", "Licensed under the {Apache} License, Version {2}.0"),
    ("CC0-1.0", "{CC0} 1.0 Universal"),
    ("All-Rights-Reserved", "{All rights reserved}"),
)

_GNU_NOTICES = (
    "Licensed under the {GNU %s General Public} License, version {%s}",
    """is free software: you can {redistribute} it and/or modify it under the terms of the {GNU %s General Public}
    License as published by the Free Software Foundation, either version {%s} of the License""",
)
_GNU_VERSIONS = (
    ("GPL-2.0", "", "2"),
    ("GPL-3.0", "", "3"),
    ("LGPL-2.1", "Lesser", "2.1"),
    ("LGPL-3.0", "Lesser", "3"),
    ("AGPL-3.0", "Affero", "3"),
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
    *_LICENSE_TEXTS,
    *(
        (name, notice % (variant, version))
        for name, variant, version in _GNU_VERSIONS
        for notice in _GNU_NOTICES
    ),
    *((f"CC-{code}-4.0", f"{{CC {code} 4.0}}") for code, _ in _CREATIVE_COMMONS),
    *(
        (f"CC-{code}-4.0", f"Creative Commons {{{terms} 4.0}} International")
        for code, terms in _CREATIVE_COMMONS
    ),
)
