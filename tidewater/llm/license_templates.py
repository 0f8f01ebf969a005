"""Wording of common licenses, with markup for what may differ.

``<<optional>>...<<end>>`` may be left out, and ``<<words:N>>`` stands for up to N words
of any kind, such as a name or a year.  All other words must be there, in this order;
letter case, punctuation and line breaks don't matter.
"""

_WARRANTY = """
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL <<words:12>> BE
LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF
OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_BSD_START = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
conditions are met: <<words:1>> Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer. <<words:1>> Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
"""

_BSD_END = """
THIS SOFTWARE IS PROVIDED BY <<words:12>> "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL <<words:12>> BE
LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO,
PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

# Pairs of a label and a template; a license may have several.
TEMPLATES = [
    ("mit", f"""
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy,
modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software
is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice
<<optional>>(including the next paragraph)<<end>> shall be included in all copies or substantial portions of the Software.
{_WARRANTY}"""),
    ("bsd-2-clause", f"{_BSD_START} {_BSD_END}"),
    ("bsd-3-clause", f"""{_BSD_START} <<words:1>> Neither the name of <<words:12>> nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission. {_BSD_END}"""),
    ("isc", """
Permission to use, copy, modify, and<<optional>>/or<<end>> distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("apache-2.0", """
Licensed under the Apache License, Version 2.0 <<optional>>(the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at <<words:1>>://www.apache.org/licenses/LICENSE-2.0<<end>>"""),
    ("gpl-2.0", "under the terms of <<optional>>version 2 of<<end>> the GNU General Public License version 2"),
    ("gpl-2.0", "GNU General Public License as published by the Free Software Foundation; either version 2"),
    ("gpl-3.0", """
GNU General Public License<<optional>> as published by the Free Software Foundation<<end>>, <<optional>>either<<end>> version 3
<<optional>>of the License<<end>> <<optional>>, or (at your option) any later version<<end>>"""),
    ("cc-by-4.0", "licensed under <<optional>>a<<end>> <<optional>>Creative Commons<<end>> CC BY 4.0"),
    ("cc-by-4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc-4.0", "licensed under CC BY-NC 4.0"),
    ("cc-by-sa-4.0", "licensed under CC BY-SA 4.0"),
    ("mit", "<<optional>>is<<end>> released under the <<optional>>terms of the<<end>> MIT License"),
]
