"""Text templates for license detection."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A license text to search for and the label assigned to its matches.

    Attributes:
        is_phrase: Whether to require an exact phrase match. Otherwise, most of the words must occur close together.
    """

    label: str
    text: str
    is_phrase: bool = False


# The names of the three most common families of software licenses.
BASE_PHRASES = (
    LicenseTemplate("mit", "MIT License", is_phrase=True),
    LicenseTemplate("apache", "Apache License", is_phrase=True),
    LicenseTemplate("gpl", "General Public License", is_phrase=True),
)

# Additional license names and common short rights statements.
PHRASES = (
    LicenseTemplate("agpl", "Affero General Public License", is_phrase=True),
    LicenseTemplate("lgpl", "Lesser General Public License", is_phrase=True),
    LicenseTemplate("mpl", "Mozilla Public License", is_phrase=True),
    LicenseTemplate("bsd", "BSD License", is_phrase=True),
    LicenseTemplate("creative-commons", "Creative Commons Attribution", is_phrase=True),
    LicenseTemplate("creative-commons", "CC BY", is_phrase=True),
    LicenseTemplate("cc-by-nc", "CC BY-NC", is_phrase=True),
    LicenseTemplate("cc-by-nd", "CC BY-ND", is_phrase=True),
    LicenseTemplate("cc-by-sa", "CC BY-SA", is_phrase=True),
    LicenseTemplate("cc0", "CC0 1.0", is_phrase=True),
    LicenseTemplate("all-rights-reserved", "All rights reserved", is_phrase=True),
)

# The opening text of standard public license notices.
NOTICES = (
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    LicenseTemplate(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    LicenseTemplate(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation",
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    LicenseTemplate(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software",
    ),
)

TEMPLATES = BASE_PHRASES + PHRASES + NOTICES
