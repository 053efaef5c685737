"""License notice templates for license detection. A license may have multiple templates."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    license: str
    text: str


# SPDX identifiers paired with common one-line notices and the opening text of standard headers.
DEFAULT_TEMPLATES = (
    LicenseTemplate("AGPL-3.0", "Affero General Public License, version 3"),
    LicenseTemplate("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    LicenseTemplate("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    LicenseTemplate(
        "BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    LicenseTemplate(
        "BSD-3-Clause",
        "nor the names of its contributors may be used to endorse or promote products derived from"
        " this software without specific prior written permission",
    ),
    LicenseTemplate("CC-BY-4.0", "CC BY 4.0"),
    LicenseTemplate("CC-BY-4.0", "Creative Commons Attribution 4.0"),
    LicenseTemplate("CC-BY-NC-4.0", "CC BY-NC 4.0"),
    LicenseTemplate("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0"),
    LicenseTemplate("CC-BY-SA-4.0", "CC BY-SA 4.0"),
    LicenseTemplate("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0"),
    LicenseTemplate("CC0-1.0", "CC0 1.0 Universal"),
    LicenseTemplate("GPL-2.0", "GNU General Public License, version 2"),
    LicenseTemplate("GPL-3.0", "GNU General Public License, version 3"),
    LicenseTemplate("GPL-3.0", "SPDX-License-Identifier: GPL-3.0"),
    LicenseTemplate(
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
    ),
    LicenseTemplate("LGPL-2.1", "Lesser General Public License, version 2"),
    LicenseTemplate("LGPL-3.0", "Lesser General Public License, version 3"),
    LicenseTemplate("LicenseRef-All-Rights-Reserved", "All rights reserved"),
    LicenseTemplate(
        "LicenseRef-GPL-Header",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License"
        " as published by the Free Software Foundation",
    ),
    LicenseTemplate("MIT", "under the MIT License"),
    LicenseTemplate("MIT", "SPDX-License-Identifier: MIT"),
    LicenseTemplate(
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction",
    ),
    LicenseTemplate(
        "MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"
    ),
    LicenseTemplate(
        "Unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)
