"""Labelled texts used to train the licence classifier and to confirm its predictions."""

# Common names and identifiers of public licences, by family.
LICENCE_NAMES = {
    "AGPL": [
        "the GNU Affero General Public License",
        "the GNU AGPL, version 3",
        "AGPL-3.0-or-later",
    ],
    "Apache": [
        "the Apache License, Version 2.0",
        "the Apache Software License",
        "Apache-2.0",
    ],
    "BSD": ["the BSD 3-Clause License", "the simplified BSD License", "BSD-2-Clause"],
    "CC-BY": [
        "a Creative Commons Attribution 4.0 International License",
        "CC BY 4.0",
        "CC-BY-3.0",
    ],
    "CC-BY-NC": [
        "a Creative Commons Attribution-NonCommercial License",
        "CC BY-NC 4.0",
        "CC-BY-NC-SA-3.0",
    ],
    "CC-BY-SA": [
        "a Creative Commons Attribution-ShareAlike License",
        "CC BY-SA 4.0",
        "CC-BY-SA-3.0",
    ],
    "GPL": [
        "the GNU General Public License, version 3",
        "the GNU GPL, version 2",
        "GPL-3.0-or-later",
    ],
    "LGPL": [
        "the GNU Lesser General Public License",
        "the GNU LGPL, version 3",
        "LGPL-2.1-or-later",
    ],
    "MIT": ["the MIT License", "the Expat License", "MIT"],
    "MPL": ["the Mozilla Public License, version 2.0", "the MPL 2.0", "MPL-2.0"],
    "public-domain": [
        "the CC0 1.0 Universal Public Domain Dedication",
        "the Unlicense",
        "CC0-1.0",
    ],
}

# Licence grant statements, with a placeholder for the licence name.
GRANT_TEMPLATES = [
    "Licensed under {}.",
    "Released under {}.",
    "This work is licensed under {}.",
    "This project is distributed under the terms of {}.",
    "The content is available under {}.",
    "SPDX-License-Identifier: {}",
]

# Standard licence notices and common proprietary notices, by family.
NOTICES = {
    "AGPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the "
        "GNU Affero General Public License as published by the Free Software Foundation.",
    ],
    "Apache": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND.',
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    ],
    "GPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the "
        "GNU General Public License as published by the Free Software Foundation.",
        "You should have received a copy of the GNU General Public License along with this program.",
    ],
    "LGPL": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the "
        "GNU Lesser General Public License as published by the Free Software Foundation.",
    ],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files, to deal in the Software without restriction.",
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software.",
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
    ],
    "proprietary": [
        "All rights reserved.",
        "Copyright (c) the publisher. All rights reserved.",
        "All rights reserved by the copyright holder.",
        "All rights are reserved by the author.",
        "No part of this publication may be reproduced without prior written permission. All rights reserved.",
        "Unauthorized copying of this file is strictly prohibited. Proprietary and confidential.",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain.",
        "The author has dedicated this work to the public domain by waiving all rights under copyright law.",
    ],
}

# Sentences that use licence vocabulary but do not grant a licence.
HARD_NEGATIVES = [
    "She studied at MIT and was released from her contract under pressure.",
    "The Apache web server is available in version 2.4.",
    "Apache Spark reads the file and distributes the work.",
    "He lost his driving license and had to use public transport.",
    "The general public may not use this entrance without permission.",
    "The bar is licensed to sell wine under certain conditions.",
    "A gnu is a large antelope, and the lesser kudu is a smaller one.",
    "All seats are reserved for members of the foundation.",
    "All people have equal rights under the law.",
    "The House of Commons found a creative way to share the cost.",
    "The prisoner was released under the terms of an amnesty.",
    "Mozilla published a new version of its software.",
    "The BSD socket interface is described in the documentation files.",
    "Send the letter to the author and put me in CC by Monday.",
    "Admission to the library is free of charge for any person under twelve.",
    "The domain name is available to the public.",
    "Which license should I choose for this project?",
    "The article compares the GPL with the MIT License and other licenses.",
    "The attribution of this work to the painter is disputed.",
    "Das Buch ist mit Bildern und mit Karten erschienen.",
]


def templates() -> list[tuple[str, str]]:
    """Return ``(family, text)`` for every notice and every combination of grant template and licence name."""
    grants = [
        (family, template.format(name))
        for family, names in LICENCE_NAMES.items()
        for name in names
        for template in GRANT_TEMPLATES
    ]
    return grants + [
        (family, text) for family, texts in NOTICES.items() for text in texts
    ]
