"""License templates and phrases used for classifier training and similarity matching."""

# Standard suffix of a copyright line, even when an open-source license follows it.
ALL_RIGHTS_RESERVED = "All rights reserved."

# A line ending in one of these words continues on the next line, even if that line starts with a capital.
LINE_CONTINUATION_WORDS = (
    "the",
    "of",
    "under",
    "GNU",
    "Lesser",
    "Affero",
    "General",
    "Public",
)

# Templates by license family: titles, excerpts from the published license texts, and common license notices.
TEMPLATES = {
    "AGPL": (
        "This program is licensed under the GNU Affero General Public License, version 3.",
        "You can redistribute it and/or modify it under the terms of the GNU Affero General Public License"
        " as published by the Free Software Foundation.",
        "GNU Affero General Public License",
        "SPDX-License-Identifier: AGPL-3.0",
    ),
    "Apache": (
        "Licensed under the Apache License, Version 2.0",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements.",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is"
        ' distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND.',
        "Licensed under the Apache 2.0 License.",
        "http://www.apache.org/licenses/",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "Artistic": (
        "Licensed under the Artistic License 2.0.",
        "SPDX-License-Identifier: Artistic-2.0",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted"
        " provided that the following conditions are met.",
        "Use of this source code is governed by a BSD-style license.",
        "Licensed under the BSD 2-Clause License.",
        "Licensed under the BSD 3-Clause License.",
        "BSD 3-Clause License",
        "SPDX-License-Identifier: BSD-3-Clause",
    ),
    "CC-BY": (
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0",
    ),
    "CC-BY-NC": (
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Licensed under CC BY-NC 4.0",
        "Licensed under CC BY-NC-ND 4.0",
        "Licensed under CC BY-NC-SA 4.0",
    ),
    "CC-BY-ND": (
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
        "Licensed under CC BY-ND 4.0",
    ),
    "CC-BY-SA": (
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
        "Licensed under CC BY-SA 4.0",
    ),
    "GFDL": (
        "Permission is granted to copy, distribute and/or modify this document under the terms of the"
        " GNU Free Documentation License.",
        "GNU Free Documentation License",
        "SPDX-License-Identifier: GFDL-1.3",
    ),
    "GPL": (
        "This program is licensed under the GNU General Public License, version 2.",
        "This program is licensed under the GNU General Public License, version 3.",
        "You can redistribute it and/or modify it under the terms of the GNU General Public License"
        " as published by the Free Software Foundation.",
        "Licensed under the GNU GPL.",
        "GNU General Public License",
        "SPDX-License-Identifier: GPL-2.0",
        "SPDX-License-Identifier: GPL-3.0",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee"
        " is hereby granted.",
        "Licensed under the ISC License.",
        "SPDX-License-Identifier: ISC",
    ),
    "LGPL": (
        "This library is licensed under the GNU Lesser General Public License, version 3.",
        "You can redistribute it and/or modify it under the terms of the GNU Lesser General Public License"
        " as published by the Free Software Foundation.",
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "SPDX-License-Identifier: LGPL-2.1",
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
        " associated documentation files.",
        "The above copyright notice and this permission notice shall be included in all copies or substantial"
        " portions of the Software.",
        "Licensed under the MIT License.",
        "SPDX-License-Identifier: MIT",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, version 2.0.",
        "Mozilla Public License",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "proprietary": (
        ALL_RIGHTS_RESERVED,
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
        "No copyright is claimed, and this work is in the public domain.",
        "This work is in the public domain.",
        "This work has been put into the public domain.",
        "This work is placed in the public domain.",
        "To the extent possible under law, the authors have dedicated all copyright and related and neighboring"
        " rights to this work to the public domain worldwide.",
        "This work is marked with CC0 1.0 Universal.",
        "CC0 1.0 Universal",
        "SPDX-License-Identifier: CC0-1.0",
    ),
}

# Names and aliases of each license family, without version numbers.
NAMES = {
    "AGPL": (
        "GNU Affero General Public License",
        "Affero General Public License",
        "Affero GPL",
        "GNU AGPL",
        "AGPL",
    ),
    "Apache": ("Apache", "Apache Software License"),
    "Artistic": ("Artistic",),
    "BSD": ("BSD",),
    "CC-BY": ("Creative Commons Attribution", "CC BY"),
    "CC-BY-NC": (
        "Creative Commons Attribution-NonCommercial",
        "Creative Commons Attribution Non Commercial",
        "CC BY-NC",
    ),
    "CC-BY-ND": (
        "Creative Commons Attribution-NoDerivatives",
        "Creative Commons Attribution No Derivatives",
        "CC BY-ND",
    ),
    "CC-BY-SA": (
        "Creative Commons Attribution-ShareAlike",
        "Creative Commons Attribution Share Alike",
        "CC BY-SA",
    ),
    "GFDL": ("GNU Free Documentation License", "GNU FDL", "GFDL"),
    "GPL": ("GNU General Public License", "General Public License", "GNU GPL", "GPL"),
    "ISC": ("ISC",),
    "LGPL": (
        "Lesser General Public License",
        "Library General Public License",
        "Lesser GPL",
        "GNU LGPL",
        "LGPL",
    ),
    "MIT": ("MIT", "Expat"),
    "MPL": ("Mozilla Public License", "MPL"),
    "public-domain": ("CC0", "Unlicense", "Public Domain"),
}

# Phrases around a license name that indicate the license applies. ^ and $ anchor to the paragraph's start and end.
APPLYING_PHRASES = (
    "under {}",
    "governed by {}",
    "covered by {}",
    "subject to {}",
    "licensed as {}",
    "identifier {}",
    "{} licensed",
    "^ {} $",
    "work is in {}",
    "put into {}",
    "placed in {}",
    "licensed into {}",
)
# A notice with no known family must contain one of these phrases after synonym normalization.
GRANTING_PHRASES = (
    "licensed under",
    "under the terms",
    "governed by",
    "license identifier",
)
# Words allowed between a license name and its applying phrase: connectives, version qualifiers and release months.
FILLER_WORDS = frozenset(
    "a an the of terms conditions either both and or dual license licenses gnu version only later clause style new"
    " revised modified simplified international universal unported"
    " january february march april may june july august september october november december".split()
)

# A clause grants no license if one of NEGATIONS closely precedes one of GRANTING_WORDS.
# Neither does the part of a clause that follows one of COMPARISON_PHRASES.
NEGATIONS = (
    "not",
    "never",
    "no longer",
    "neither",
    "nor",
    "isn't",
    "aren't",
    "wasn't",
    "formerly",
    "previously",
)
GRANTING_WORDS = (
    "licensed",
    "licenced",
    "released",
    "distributed",
    "published",
    "available",
    "covered",
    "governed",
    "dedicated",
    "placed",
    "subject",
    "under",
    "public domain",
)
COMPARISON_PHRASES = (
    "unlike",
    "compatible with",
    "incompatible with",
    "similar to",
    "such as",
    "instead of",
    "rather than",
    "compared to",
    "compared with",
)

# Markers that delimit long license texts: (opening phrases by version, closing phrases of the body or appendix).
FULL_TEXT_BOUNDARIES = {
    "AGPL": (
        ("GNU Affero General Public License Version 3, 19 November 2007",),
        ("End of terms and conditions", "how to apply and follow the GNU AGPL"),
    ),
    "Apache": (
        ("Apache License Version 2.0, January 2004",),
        ("End of terms and conditions", "limitations under the License"),
    ),
    "Artistic": (
        (
            "The intent of this document is to state the conditions under which a Package may be copied",
        ),
        ("fitness for a particular purpose. The End",),
    ),
    "GFDL": (
        (
            "GNU Free Documentation License Version 1.2, November 2002",
            "GNU Free Documentation License Version 1.3, 3 November 2008",
        ),
        ("to permit their use in free software",),
    ),
    "GPL": (
        (
            "GNU General Public License Version 1, February 1989",
            "GNU General Public License Version 2, June 1991",
            "GNU General Public License Version 3, 29 June 2007",
        ),
        (
            "End of terms and conditions",
            "That's all there is to it",
            "instead of this License",
        ),
    ),
    "LGPL": (
        (
            "GNU Library General Public License Version 2, June 1991",
            "GNU Lesser General Public License Version 2.1, February 1999",
            "GNU Lesser General Public License Version 3, 29 June 2007",
        ),
        (
            "End of terms and conditions",
            "That's all there is to it",
            "to choose that version for the Library",
        ),
    ),
    "MPL": (
        (
            "Mozilla Public License Version 1.1, 1. Definitions",
            "Mozilla Public License Version 2.0, 1. Definitions",
        ),
        ("for Your Modifications", "as defined by the Mozilla Public License"),
    ),
    "public-domain": (
        ("Creative Commons Legal Code CC0 1.0 Universal",),
        ("this CC0 or use of the Work",),
    ),
}

# Training notice templates with placeholders for one or two license names.
NAMED_NOTICE_TEMPLATES = (
    "{} License",
    "The {} License, Version 2.0",
    "License: {}",
    "License: {} 3.0 or later",
    "{}-licensed.",
    "Released under {}.",
    "This work is licensed under the {} License.",
    "You may use it under the terms of the {} license, version 2.",
    "This program is free software; you can redistribute it and/or modify it under the terms of the {}.",
    "Permission is granted to copy, distribute and/or modify this document under the terms of the {}.",
    "Use of this source code is governed by a {}-style license.",
    "This file is subject to the {} license.",
    "It is covered by the {} license.",
    "SPDX-License-Identifier: {}",
    "SPDX-License-Identifier: {} OR {}-2.0",
    "License: {}-3 and {}",
    "Dual licensed under the {} License and the {} License.",
    "Licensed under either of {} or {}, at your option.",
)
# Optional version suffixes appended to a license name.
VERSION_SUFFIXES = ("", "", "", " version 2 or later", " 3.0", " 2.0", " v. 1.1")
# Negative training templates that mention a license without applying it.
MENTION_TEMPLATES = (
    "The {} license is a popular choice among developers.",
    "We discussed the history of {} at the conference.",
    "What does the {} License allow?",
    "Critics say that the {} license is hard to read.",
    "See the website to learn more about {}.",
)

# Words used interchangeably in notices. The first word in each group is the canonical form.
SYNONYMS = (
    (
        "licensed",
        "licenced",
        "released",
        "distributed",
        "published",
        "available",
        "provided",
    ),
    ("license", "licence"),
    (
        "work",
        "program",
        "library",
        "software",
        "code",
        "file",
        "project",
        "text",
        "article",
        "content",
    ),
    ("version", "v"),
    ("gpl", "gplv2", "gplv3", "gpl2", "gpl3"),
    ("lgpl", "lgplv2", "lgplv3"),
    ("agpl", "agplv3"),
    ("noderivatives", "noderivs"),
)

# Notice templates with a placeholder for a license outside the known families.
OTHER_NOTICES = (
    "Licensed under the {} License.",
    "Licensed under the {} License, Version 2.0.",
    "This work is licensed under the {} Public License, version 1.",
    "This program is licensed under the terms of the {} License Agreement.",
    "Use of this source code is governed by the {} license.",
    "SPDX-License-Identifier: {}-1.0",
)

# Negative examples that share vocabulary with license notices.
HARD_NEGATIVES = (
    "You need a license to fish in this river.",
    "The bar is licensed to sell wine, but not under the new law.",
    "Her driving license expired and she had to obtain a copy.",
    "They studied at MIT and worked on the Apache web server.",
    "The general public may use the commons free of charge.",
    "All seats are reserved, and all citizens have equal rights.",
    "Version 2.0 of the software was released with the source code of the GNU tools.",
    "Permission is granted to park under the bridge, provided that the following rules are met.",
    "This work is published in the public interest by a creative foundation.",
    "Mozilla released version 3 of the program, and this file is part of it.",
    "The work is licensed under this License, and so is any later version of it.",
    "You may copy the program under the terms of this License.",
    "Any work that is distributed under the License keeps the terms of the License.",
    "The report was leaked, so the story is in the public domain now.",
    "Little about the talks has been put into the public domain.",
    "Each version of the License is published with a number.",
)
