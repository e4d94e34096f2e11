"""Exact phrases and standard notice templates used to detect licences."""

# A phrase matches wherever its words appear consecutively.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# A notice matches wherever most of its text appears, regardless of line wrapping or punctuation.
NOTICES = {
    "Released under the MIT License.": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
    "and associated documentation files (the Software), to deal in the Software without "
    "restriction": "mit",
    "Licensed under the Apache License, Version 2.0": "apache",
    "Unless required by applicable law or agreed to in writing, software distributed under the "
    "License is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY "
    "KIND": "apache",
    "licensed under the GNU General Public License": "gpl",
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the GNU General Public License as published by the Free Software Foundation": "gpl",
    "GNU Lesser General Public License": "lgpl",
    "GNU Affero General Public License": "agpl",
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met": "bsd",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
    "without fee is hereby granted": "isc",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl",
    "This is free and unencumbered software released into the public domain.": "unlicense",
    "CC0 1.0 Universal": "cc0",
    "CC BY 4.0": "cc-by",
    "Creative Commons Attribution 4.0": "cc-by",
    "CC BY-SA": "cc-by-sa",
    "Creative Commons Attribution-ShareAlike": "cc-by-sa",
    "CC BY-NC": "cc-by-nc",
    "Creative Commons Attribution-NonCommercial": "cc-by-nc",
    "CC BY-ND": "cc-by-nd",
    "Creative Commons Attribution-NoDerivatives": "cc-by-nd",
}
