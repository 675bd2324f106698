"""Default notice templates for license detection."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """The standard text of a license notice. A match must contain every `required` phrase and no `forbidden` phrase.

    A `fallback` notice also appears at the start of many licenses that do grant rights, so its label applies only
    when no other notice matches.
    """

    label: str
    text: str
    required: tuple[str, ...]
    forbidden: tuple[str, ...] = ()
    fallback: bool = False


# Maps phrases that explicitly name a license to their labels.
LICENSE_NAME_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

_GNU_GRANT = "is free software: you can redistribute it and/or modify it under the terms of the GNU"
_NON_COMMERCIAL = "Creative Commons Attribution-NonCommercial"

# Short notices and opening grant clauses of widely used licenses.
TEMPLATES = (
    LicenseTemplate(
        "agpl",
        f"{_GNU_GRANT} Affero General Public License",
        ("affero general public",),
    ),
    LicenseTemplate(
        "agpl",
        "under the GNU Affero General Public License",
        ("affero general public",),
    ),
    LicenseTemplate("agpl", "SPDX-License-Identifier: AGPL", ("identifier agpl",)),
    LicenseTemplate(
        "apache", "Licensed under the Apache License, Version 2.0", ("apache",)
    ),
    LicenseTemplate(
        "apache", "SPDX-License-Identifier: Apache-2.0", ("identifier apache",)
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    LicenseTemplate("bsd", "SPDX-License-Identifier: BSD", ("identifier bsd",)),
    LicenseTemplate(
        "cc-by", "Licensed under CC BY", ("cc by",), ("by nc", "by nd", "by sa")
    ),
    LicenseTemplate(
        "cc-by",
        "licensed under a Creative Commons Attribution",
        ("creative commons attribution",),
        ("noncommercial", "noderivatives", "sharealike"),
    ),
    LicenseTemplate(
        "cc-by-nc", "Licensed under CC BY-NC", ("cc by nc",), ("nc nd", "nc sa")
    ),
    LicenseTemplate(
        "cc-by-nc",
        _NON_COMMERCIAL,
        ("attribution noncommercial",),
        ("noderivatives", "sharealike"),
    ),
    LicenseTemplate("cc-by-nc-nd", "Licensed under CC BY-NC-ND", ("cc by nc nd",)),
    LicenseTemplate(
        "cc-by-nc-nd",
        f"{_NON_COMMERCIAL}-NoDerivatives",
        ("noncommercial noderivatives",),
    ),
    LicenseTemplate("cc-by-nc-sa", "Licensed under CC BY-NC-SA", ("cc by nc sa",)),
    LicenseTemplate(
        "cc-by-nc-sa", f"{_NON_COMMERCIAL}-ShareAlike", ("noncommercial sharealike",)
    ),
    LicenseTemplate("cc-by-nd", "Licensed under CC BY-ND", ("cc by nd",)),
    LicenseTemplate(
        "cc-by-nd",
        "Creative Commons Attribution-NoDerivatives",
        ("attribution noderivatives",),
    ),
    LicenseTemplate("cc-by-sa", "Licensed under CC BY-SA", ("cc by sa",)),
    LicenseTemplate(
        "cc-by-sa",
        "Creative Commons Attribution-ShareAlike",
        ("attribution sharealike",),
    ),
    LicenseTemplate("cc0", "CC0 1.0 Universal Public Domain Dedication", ("cc0",)),
    LicenseTemplate(
        "gpl", f"{_GNU_GRANT} General Public License", ("gnu general public",)
    ),
    LicenseTemplate(
        "gpl", "under the GNU General Public License", ("gnu general public",)
    ),
    LicenseTemplate("gpl", "SPDX-License-Identifier: GPL", ("identifier gpl",)),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted",
        ("with or without fee", "is hereby granted"),
    ),
    LicenseTemplate(
        "lgpl",
        f"{_GNU_GRANT} Lesser General Public License",
        ("lesser general public",),
    ),
    LicenseTemplate(
        "lgpl",
        "under the GNU Lesser General Public License",
        ("lesser general public",),
    ),
    LicenseTemplate("lgpl", "SPDX-License-Identifier: LGPL", ("identifier lgpl",)),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files",
        ("is hereby granted", "free of charge"),
    ),
    LicenseTemplate("mit", "under the MIT License", ("the mit",)),
    LicenseTemplate("mit", "SPDX-License-Identifier: MIT", ("identifier mit",)),
    LicenseTemplate(
        "mpl", "subject to the terms of the Mozilla Public License", ("mozilla public",)
    ),
    LicenseTemplate("mpl", "SPDX-License-Identifier: MPL", ("identifier mpl",)),
    LicenseTemplate(
        "proprietary", "All rights reserved", ("all rights reserved",), fallback=True
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
)
