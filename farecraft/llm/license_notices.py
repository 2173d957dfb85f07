"""Default labelled training paragraphs for the licence classifier."""

from collections.abc import Iterator

UNKNOWN_LICENSE = "unknown"

# Common names for each licence family.
LICENSE_NAMES = {
    "AGPL": (
        "the GNU Affero General Public License",
        "the GNU Affero General Public License, version 3",
        "the GNU AGPL",
        "AGPL-3.0",
        "AGPLv3",
    ),
    "Apache": (
        "the Apache License",
        "the Apache License, Version 2.0",
        "the Apache Software License",
        "Apache-2.0",
    ),
    "BSD": (
        "the BSD License",
        "a BSD-style license",
        "the 3-Clause BSD License",
        "BSD-2-Clause",
        "BSD-3-Clause",
    ),
    "CC-BY": (
        "CC BY",
        "CC BY 3.0",
        "CC BY 4.0",
        "a Creative Commons Attribution License",
        "the Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-NC": (
        "CC BY-NC",
        "CC BY-NC 4.0",
        "CC BY-NC-ND 4.0",
        "CC BY-NC-SA 3.0",
        "a Creative Commons Attribution-NonCommercial License",
        "the Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ),
    "CC-BY-ND": (
        "CC BY-ND",
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivs License",
        "the Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-SA": (
        "CC BY-SA",
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike License",
        "the Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "GPL": (
        "the GNU General Public License",
        "the GNU General Public License, version 2",
        "the GNU GPL",
        "GPL-3.0",
        "GPLv2",
        "GPLv3",
    ),
    "LGPL": (
        "the GNU Lesser General Public License",
        "the GNU Lesser General Public License, version 2.1",
        "the GNU LGPL",
        "LGPL-3.0",
        "LGPLv3",
    ),
    "MIT": ("MIT", "the MIT License", "an MIT-style license", "the Expat License"),
    "MPL": (
        "the Mozilla Public License",
        "the Mozilla Public License, v. 2.0",
        "MPL-2.0",
    ),
    "public-domain": (
        "CC0",
        "CC0 1.0 Universal",
        "Creative Commons Zero",
        "the Unlicense",
    ),
    UNKNOWN_LICENSE: (
        "the Eclipse Public License, version 2.0",
        "the GNU Free Documentation License",
        "the Open Government License",
        "the Artistic License 2.0",
        "a separate license",
        "state law",
        "new management",
    ),
}

# Common notice templates, with a placeholder for the licence name.
NOTICE_TEMPLATES = (
    "Licensed under {}.",
    "Released under {}.",
    "Distributed under {}.",
    "Available under {}.",
    "Published under {}.",
    "License: {}",
    "SPDX-License-Identifier: {}",
    "This work is licensed under {}.",
    "This project is provided under the terms of {}.",
    "Use of this source code is governed by {}.",
    "Except where otherwise noted, content on this site is covered by {}.",
    "You can redistribute it and/or modify it under the terms of {}.",
)

# Boilerplate that identifies a family without naming it, plus hard negative examples.
STANDARD_SENTENCES = {
    "Apache": (
        "You may not use this file except in compliance with the License.",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met:",
        "Redistributions of source code must retain the above copyright notice",
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy",
        "The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Copyright. All rights reserved.",
        "Copyright (c) the authors. All rights reserved.",
        "All rights reserved worldwide.",
        "All rights are reserved by the publisher.",
        "Proprietary and confidential. All rights reserved.",
        "Unauthorized copying of this file is strictly prohibited.",
        "No part of this work may be reproduced without prior written permission.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is in the public domain.",
        "This work has been dedicated to the public domain.",
        "Released into the public domain.",
    ),
    UNKNOWN_LICENSE: (
        "They studied at MIT before moving abroad.",
        "Wir fahren mit dem Zug.",
        "The Apache web server was restarted with version 2.",
        "A driving license is required to rent a car.",
        "The museum is open to the general public free of charge.",
        "All seats are reserved.",
        "Human rights belong to all people.",
        "A creative speech was given in the House of Commons.",
        "Send it by mail and cc the team.",
        "The gnu is a lesser known antelope.",
        "Mozilla released a new browser for BSD systems.",
        "The domain name is public.",
        "Only licensed electricians may do this work.",
        "Read the license terms and conditions before you use the software.",
    ),
}


def generate_standard_notices() -> Iterator[tuple[str, str]]:
    """Yield (family, paragraph) pairs for every name in every template, then standard sentences."""
    for family, names in LICENSE_NAMES.items():
        yield from (
            (family, template.format(name))
            for name in names
            for template in NOTICE_TEMPLATES
        )
    for family, sentences in STANDARD_SENTENCES.items():
        yield from ((family, sentence) for sentence in sentences)
