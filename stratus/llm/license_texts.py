"""License texts and notices as templates.

``<<beginOptional>>`` and ``<<endOptional>>`` enclose wording that may be left
out; ``<<var words="0-20">>`` stands for up to 20 words of the licensor's own.
All other words are mandatory.  Case, punctuation and line breaks don't count.
"""

_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
<<beginOptional>>1.<<endOptional>> Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer.
<<beginOptional>>2.<<endOptional>> Redistributions in binary form must reproduce the above copyright notice, this list
of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
"""

_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY <<var words="1-20">> "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT
LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT
SHALL <<var words="1-20">> BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES
(INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING
NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE.
"""

_GPL_REST = """
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU <<var words="0-1">> General Public License
for more details.
"""

# (label, template); a label may have several.
TEMPLATES = (
    ("mit", """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice <<beginOptional>>(including the next paragraph)<<endOptional>>
shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
<<var words="1-20">> BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("mit", "released under the <<beginOptional>>terms of the<<endOptional>> MIT License"),
    ("mit", "licensed under the <<beginOptional>>terms of the<<endOptional>> MIT License"),
    ("bsd-2-clause", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    ("bsd-3-clause", _BSD_CONDITIONS + """
<<beginOptional>>3.<<endOptional>> Neither the name of <<var words="1-20">> nor the names of its contributors may be
used to endorse or promote products derived from this software without specific prior written permission.
""" + _BSD_DISCLAIMER),
    ("isc", """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND <<var words="1-20">> DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS."""),
    ("apache", """
Licensed under the Apache License, Version <<var words="1-2">>
<<beginOptional>>(the "License"); you may not use this file except in compliance with the License. You may obtain a
copy of the License at <<var words="3-12">> Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either
express or implied. See the License for the specific language governing permissions and limitations under the
License.<<endOptional>>"""),
    ("gpl", """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
License as published by the Free Software Foundation, either version <<var words="1-2">> of the License, or (at your
option) any later version.""" + _GPL_REST),
    ("gpl", """
licensed under the <<beginOptional>>terms of the<<endOptional>> GNU General Public License
<<beginOptional>>, version <<var words="1-2">><<endOptional>>"""),
    ("cc-by", "licensed under <<beginOptional>>a<<endOptional>> Creative Commons Attribution "
              "<<var words=\"2-2\">> <<beginOptional>>International<<endOptional>> License"),
    ("cc-by", "licensed under CC BY <<var words=\"2-2\">>"),
    ("cc-by-sa", "licensed under <<beginOptional>>a<<endOptional>> Creative Commons Attribution-ShareAlike "
                 "<<var words=\"2-2\">> <<beginOptional>>International<<endOptional>> License"),
    ("cc-by-sa", "licensed under CC BY-SA <<var words=\"2-2\">>"),
    ("cc-by-nc", "licensed under <<beginOptional>>a<<endOptional>> Creative Commons Attribution-NonCommercial "
                 "<<var words=\"2-2\">> <<beginOptional>>International<<endOptional>> License"),
    ("cc-by-nc", "licensed under CC BY-NC <<var words=\"2-2\">>"),
)

# (label, phrase): a mention of a license by name.
PHRASES = (("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license"))
