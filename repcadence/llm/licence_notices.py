"""Reference notices used to train the licence classifier and verify its predictions.

Square brackets mark the words that identify a notice's licence, all of which must appear in a
matching text. A notice without brackets must match in full.
"""

from collections.abc import Iterable

# Common phrasings that apply a named licence. An ellipsis is a wildcard for another licence name.
NOTICE_TEMPLATES = (
    "Licensed under the {}.",
    "This work is licensed under a {}.",
    "Released under the {}.",
    "Available under the {}.",
    "Published under the {}.",
    "Distributed under the terms of the {}.",
    "This program is free software: you can redistribute it and/or modify it under the terms of"
    " the {} as published by its authors.",
    "This Source Code Form is subject to the terms of the {}.",
    "This file is subject to the {}.",
    "Use of this source code is governed by a {} that can be found in the LICENSE file.",
    "This file is covered by the {}.",
    "Licensed under … or the {}.",
    "Dual licensed under … and the {}.",
    "SPDX-License-Identifier: {}",
    "SPDX-License-Identifier: … OR {}",
    "SPDX-License-Identifier: … AND {}",
    "License: {}",
    "{}-licensed.",
)

# Common licence names, grouped by family.
LICENCE_NAMES = {
    "MIT": ("[MIT]", "[MIT] License", "[Expat] License"),
    "Apache": (
        "[Apache]-2.0",
        "[Apache] License 2.0",
        "[Apache Software License], Version 1.1",
    ),
    "BSD": (
        "[BSD]",
        "[BSD]-style license",
        "[BSD] 3-Clause License",
        "[2-Clause BSD] License",
        "[New BSD] License",
        "[Simplified BSD] License",
    ),
    "GPL": (
        "[GPL]",
        "[GPL]-3.0-or-later",
        "[GPLv3]",
        "[GNU GPL], version 3",
        "[GNU GPLv3]",
        "[GNU General Public License]",
    ),
    "LGPL": (
        "[LGPL]",
        "[LGPL]-3.0-or-later",
        "[LGPLv3]",
        "[GNU LGPL], version 3",
        "[GNU Lesser General Public License]",
        "[Lesser General Public License]",
        "[GNU Library General Public License]",
    ),
    "AGPL": (
        "[AGPL]",
        "[AGPL]-3.0-or-later",
        "[AGPLv3]",
        "[GNU AGPL], version 3",
        "[GNU Affero General Public License]",
        "[Affero General Public License]",
    ),
    "MPL": ("[MPL]-2.0", "[Mozilla Public License], version 2.0"),
    "CC-BY": (
        "[CC BY] 4.0",
        "[Creative Commons Attribution] 4.0 International License",
    ),
    "CC-BY-SA": (
        "[CC BY-SA] 4.0",
        "[Creative Commons Attribution-ShareAlike] 4.0 International License",
        "[Creative Commons Attribution-Share Alike] 3.0 License",
    ),
    "CC-BY-ND": (
        "[CC BY-ND] 4.0",
        "[Creative Commons Attribution-NoDerivatives] 4.0 International License",
        "[Creative Commons Attribution-NoDerivs] 3.0 License",
    ),
    "CC-BY-NC": (
        "[CC BY-NC] 4.0",
        "[CC BY-NC-SA] 4.0",
        "[CC BY-NC-ND] 4.0",
        "[Creative Commons Attribution-NonCommercial] 4.0 International License",
        "[Creative Commons Attribution-NonCommercial-ShareAlike] License",
        "[Creative Commons Attribution-NonCommercial-NoDerivatives] License",
    ),
    "public-domain": ("[CC0]", "[CC0] 1.0 Universal", "[Unlicense]"),
    "proprietary": (),
}
# Names that also have non-licence meanings, so they need more matching context.
AMBIGUOUS_NAMES = ("mit", "apache", "expat")
# Suffixes that make the preceding name refer to a different licence, or to no licence.
QUALIFIERS = (
    "nc, sa, nd, noncommercial, non commercial, sharealike, share alike, noderivatives, noderivs,"
    " no derivatives, compatible, incompatible"
).split(", ")

# Well-known sentences from the licence texts themselves.
LICENCE_EXCERPTS = {
    "MIT": (
        "Permission is hereby granted, free of charge, [to any person obtaining a copy of this"
        " software] and associated documentation files, to deal in the Software",
    ),
    "Apache": (
        "You may obtain a copy of the License at http://www.[apache.org/licenses]/LICENSE",
    ),
    "BSD": (
        "[Redistribution and use in source and binary forms], with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    "public-domain": (
        "This work is [dedicated to the public domain].",
        "[Placed in the public domain].",
        "[Released into the public domain].",
        "This is [free and unencumbered software]",
    ),
    "proprietary": (
        "All rights reserved.",
        "Proprietary and confidential.",
        "[Unauthorized copying] of this file is strictly prohibited.",
        "[No part of this publication may be reproduced] without permission.",
    ),
}

# Real and fictional licences outside the listed families. Used as negative examples so the
# classifier does not predict a family from the template wording alone.
UNLISTED_LICENCE_NAMES = (
    "[ISC]",
    "[Zlib] License",
    "[Artistic] License 2.0",
    "[Boost Software License], Version 1.0",
    "[Academic Free License]",
    "[Microsoft Public License]",
    "[European Union Public License], version 1.2",
    "[Common Development and Distribution License]",
    "[Nethack General Public License]",
    "[GNU All-Permissive License]",
    "[Open Data Commons Attribution License]",
    "[Creative Commons Sampling Plus] 1.0 License",
    "[LicenseRef-Custom]-1.0-or-later",
    "[Example Community] 4.0 International License",
    "[Harbour Source]-style license",
    "[Riverside] 3-Clause License",
)

# Sentences that share vocabulary with the notices but do not grant a licence.
HARD_NEGATIVES = (
    "This work is licensed under a separate agreement.",
    "Version 2.0 was released under a new name, and version 3.0 is available now.",
    "You need a driving license to rent a car, and the bar is licensed until midnight.",
    "They studied software at MIT and later worked for the foundation.",
    "The Apache server writes a copy of each file to its log.",
    "The gnu is an antelope that the general public can see at the zoo.",
    "All seats are reserved, and the rights of passengers are protected.",
    "The public library is free of charge and open to any person.",
    "The domain was registered by a creative agency, and the text is available in the commons.",
    "Copying is prohibited in the exam, and the results are confidential.",
    "The source code and documentation were published by Mozilla.",
)


def render_notices(
    names: Iterable[str], templates: Iterable[str] = NOTICE_TEMPLATES
) -> tuple[str, ...]:
    """Render a notice for every combination of template and licence name."""
    return tuple(template.format(name) for template in templates for name in names)


NOTICES = {
    family: render_notices(names) + LICENCE_EXCERPTS.get(family, ())
    for family, names in LICENCE_NAMES.items()
}
NEGATIVE_EXAMPLES = render_notices(UNLISTED_LICENCE_NAMES) + HARD_NEGATIVES
