"""Text templates for license detection."""

from pathlib import Path
from typing import NamedTuple


class Template(NamedTuple):
    """Text that identifies the license `label`. If `exact` is set, it must match word for word."""

    label: str
    text: str
    exact: bool = False


def read_templates(directory: str) -> tuple[Template, ...]:
    """Load a template from each `.txt` file in a local directory, using the lowercased file stem as its label."""
    files = sorted(file for file in Path(directory).iterdir() if file.suffix == ".txt")
    return tuple(
        Template(file.stem.lower(), file.read_text(encoding="utf-8")) for file in files
    )


# The names of the three most common licenses.
COMMON_NAMES = (
    Template("mit", "MIT License", exact=True),
    Template("apache", "Apache License", exact=True),
    Template("gpl", "General Public License", exact=True),
)

# Names and abbreviations of other licenses.
OTHER_NAMES = (
    Template("lgpl", "Lesser General Public License", exact=True),
    Template("agpl", "Affero General Public License", exact=True),
    Template("mpl", "Mozilla Public License", exact=True),
    Template("epl", "Eclipse Public License", exact=True),
    Template("bsd", "BSD License", exact=True),
    Template("isc", "ISC License", exact=True),
    Template("cc0", "CC0 1.0", exact=True),
    Template("cc-by", "CC BY 4.0", exact=True),
    Template("cc-by", "Creative Commons Attribution 4.0", exact=True),
    Template("cc-by-sa", "CC BY-SA", exact=True),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike", exact=True),
    Template("cc-by-nc", "CC BY-NC", exact=True),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial", exact=True),
    Template("cc-by-nd", "CC BY-ND", exact=True),
    Template("cc-by-nd", "Creative Commons Attribution-NoDerivatives", exact=True),
    Template("all-rights-reserved", "All rights reserved", exact=True),
)

_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as "
    "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
)

# Distinctive sentences from standard license notices.
NOTICES = (
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    Template(
        "mit",
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software.",
    ),
    Template(
        "apache",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    ),
    Template(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    Template("gpl", _GNU_NOTICE.format("General Public License")),
    Template("lgpl", _GNU_NOTICE.format("Lesser General Public License")),
    Template("agpl", _GNU_NOTICE.format("Affero General Public License")),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)

TEMPLATES = COMMON_NAMES + OTHER_NAMES + NOTICES
