"""Default phrases and notice templates for the license scan."""

from typing import NamedTuple


class Template(NamedTuple):
    """A license notice. Templates in the same `family` are similar, so only the best match labels a block of text."""

    label: str
    family: str
    text: str


# Phrases that explicitly name a license, mapped to their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Common one-line notices and the opening words of each license's recommended header.
TEMPLATES = (
    Template(
        "gpl", "gnu", "This work is licensed under the GNU General Public License"
    ),
    Template(
        "gpl",
        "gnu",
        "This program is free software: you can redistribute it and/or modify it under the terms of the "
        "GNU General Public License as published by the Free Software Foundation",
    ),
    Template(
        "lgpl",
        "gnu",
        "This library is free software; you can redistribute it and/or modify it under the terms of the "
        "GNU Lesser General Public License as published by the Free Software Foundation",
    ),
    Template(
        "agpl",
        "gnu",
        "This program is free software: you can redistribute it and/or modify it under the terms of the "
        "GNU Affero General Public License as published by the Free Software Foundation",
    ),
    Template("apache", "apache", "Licensed under the Apache License, Version 2.0"),
    Template("mit", "mit", "Released under MIT License"),
    Template(
        "mit",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files",
    ),
    Template(
        "bsd",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    Template(
        "isc",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    Template(
        "mpl",
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    Template(
        "unlicense",
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    Template("cc0", "cc0", "CC0 1.0 Universal Public Domain Dedication"),
    Template("cc-by", "cc", "Licensed under CC BY 4.0"),
    Template("cc-by-sa", "cc", "Licensed under CC BY-SA 4.0"),
    Template("cc-by-nd", "cc", "Licensed under CC BY-ND 4.0"),
    Template("cc-by-nc", "cc", "Licensed under CC BY-NC 4.0"),
    Template("cc-by-nc-sa", "cc", "Licensed under CC BY-NC-SA 4.0"),
    Template("cc-by-nc-nd", "cc", "Licensed under CC BY-NC-ND 4.0"),
    Template(
        "cc-by",
        "cc",
        "licensed under a Creative Commons Attribution 4.0 International License",
    ),
    Template(
        "cc-by-sa",
        "cc",
        "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    Template(
        "cc-by-nc",
        "cc",
        "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    Template("all-rights-reserved", "reserved", "All rights reserved"),
)
