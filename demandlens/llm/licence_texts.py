"""Usual wordings of licence notices, by licence family."""

NOTICES = {
    "AGPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
        "Licensed under the GNU Affero General Public License, version 3.",
        "Released under the AGPL v3.",
        "SPDX-License-Identifier: AGPL-3.0-only",
    ],
    "Apache": [
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "Licensed under the Apache License, Version 2.0.",
        "Released under the Apache 2.0 license.",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Licensed under the BSD 3-Clause License.",
        "Released under the BSD license.",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "CC BY": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0.",
    ],
    "CC BY-NC": [
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Licensed under CC BY-NC 4.0.",
    ],
    "CC BY-SA": [
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Licensed under CC BY-SA 4.0.",
    ],
    "CC0": [
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
        "Released under CC0 1.0 Universal.",
    ],
    "GPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "This work is licensed under the GNU General Public License, version 3.",
        "Released under the GPL v2 or later.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ],
    "LGPL": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
        "Licensed under the GNU Lesser General Public License, version 3.",
        "SPDX-License-Identifier: LGPL-2.1-only",
    ],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction",
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "SPDX-License-Identifier: MIT",
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, version 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "Artistic": ["This library is free software; you can redistribute it and/or modify it under the terms of the Artistic License 2.0."],
    "Boost": [
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license",
        "Distributed under the Boost Software License, Version 1.0.",
    ],
    "CC BY-NC-ND": ["This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License."],
    "CC BY-NC-SA": ["This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."],
    "CC BY-ND": ["This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."],
    "EPL": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "OFL": ["This Font Software is licensed under the SIL Open Font License, Version 1.1."],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "Zlib": ["This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software."],
}

# Names of the families in short notices, without versions and words like "license".
NAMES = {
    "AGPL": ["AGPL", "AGPLv3", "GNU AGPL", "GNU AGPLv3", "GNU Affero General Public", "Affero General Public"],
    "Apache": ["Apache", "ASL", "Apache Foundation"],
    "Artistic": ["Artistic", "Perl Artistic"],
    "BSD": ["BSD", "New BSD", "Modified BSD", "Simplified BSD", "Revised BSD", "0BSD"],
    "Boost": ["Boost", "BSL"],
    "CC BY": ["CC BY", "Creative Commons Attribution"],
    "CC BY-NC": ["CC BY NC", "Creative Commons Attribution NonCommercial", "Creative Commons Attribution Non Commercial"],
    "CC BY-NC-ND": ["CC BY NC ND", "Creative Commons Attribution NonCommercial NoDerivatives", "Creative Commons Attribution NonCommercial NoDerivs"],
    "CC BY-NC-SA": ["CC BY NC SA", "Creative Commons Attribution NonCommercial ShareAlike"],
    "CC BY-ND": ["CC BY ND", "Creative Commons Attribution NoDerivatives", "Creative Commons Attribution NoDerivs"],
    "CC BY-SA": ["CC BY SA", "Creative Commons Attribution ShareAlike", "Creative Commons Attribution Share Alike"],
    "CC0": ["CC0", "Creative Commons Zero", "Creative Commons CC0"],
    "EPL": ["EPL", "Eclipse Public", "Eclipse"],
    "GPL": ["GPL", "GPLv2", "GPLv3", "GNU GPL", "GNU GPLv2", "GNU GPLv3", "GNU General Public", "General Public"],
    "ISC": ["ISC"],
    "LGPL": ["LGPL", "LGPLv2", "LGPLv3", "GNU LGPL", "GNU LGPLv3", "GNU Lesser General Public", "GNU Library General Public", "Lesser General Public"],
    "MIT": ["MIT", "Expat", "MIT Expat", "MIT X11"],
    "MPL": ["MPL", "MPLv2", "Mozilla Public", "Mozilla"],
    "OFL": ["OFL", "SIL OFL", "SIL Open Font", "Open Font"],
    "Unlicense": ["Unlicense"],
    "Zlib": ["Zlib", "zlib libpng"],
}

# How short notices name a licence.
PHRASES = [
    "{}", "{} License", "The {} License", "License: {}", "license = \"{}\"", "Licence {}", "SPDX-License-Identifier: {}",
    "Licensed under {}.", "Licensed under the {} license.", "Released under the {} License.", "This project is licensed under the terms of the {} license.",
    "This work is licensed under {}, see its page.", "Distributed under the {} license, see the LICENSE file for details.",
    "The code is available under the {} license.", "Published under {}.", "Provided under the {} licence.", "It may be used under the {} license.",
    "You can use this tool freely under the {} license.", "{} licensed",
]
VERSIONS = ["", "", " 2.0", " 3.0", " v3", " 4.0", " version 2", " 1.1", " 3 Clause", "-only", " or later"]
# Two licences in one notice.
PAIRS = ["{} and {}", "{} or {}", "{} OR {}", "both the {} and {}", "either {} or {}", "{} / {}"]

# Notices that name no family.
UNNAMED = [
    "Released under a permissive license.", "Licensed under the terms of the agreement.", "Published under a commercial license.",
    "Licensed under the license that comes with it.", "This software is licensed under the terms of our own license.",
    "Distributed under a proprietary license.", "The data may be used under the terms of the license agreement.",
]

# Sentences that sound alike and are no notices.
OTHER = [
    "All rights reserved.",
    "See the license file for details.",
    "This software is provided as is, without warranty of any kind.",
    "The license may be changed without notice.",
    "Published under version 2.0 of the terms.",
    "Drivers who are licensed can rent a car here.",
    "Anyone licensed under the age of 25 has to pay a fee.",
    "He lost his driving license after the accident.",
    "Her license was suspended for a year.",
    "The restaurant has a license to sell beer and wine.",
    "You need a fishing license to use this lake.",
    "Licensed doctors and nurses work in the clinic.",
    "He was released under pressure from his friends.",
    "She was released from prison under strict conditions.",
    "The film was released under a new title in March.",
    "It was published under the name of his wife.",
    "The book was published under the title of the first story.",
    "Food was distributed under the supervision of the army.",
    "The drug is available under several names.",
    "Tickets are available under the number below.",
    "The room is provided under the roof of the main house.",
    "Permission to enter the building is granted by the office.",
    "The program is free and open to any person from the city.",
    "This is the work of many people, and it is free for all of them.",
    "You can change the terms at any time in the general part of the page.",
    "The public may use the library and its software on any day of the week.",
    "In the first version of the story the author is the one to blame.",
    "Er fuhr mit dem Zug in die Stadt und kam mit seiner Frau nach Hause.",
    "Sie spricht mit den Kindern, und mit der Zeit wird es besser.",
    "We use this code for the following conditions and with other forms of the source.",
]
# Sentences that use a licence's name for something else.
MENTIONS = [
    "She studied at {} for four years.", "The new {} version was announced today.", "{} is a company with many people.",
    "We talked about {} last week.", "He works for {} in the city.", "The {} project has its own office.", "A {} helicopter landed near the house.",
    "Many people like {} because it is old.",
]
