"""Generate synthetic lines with PII annotations to train the default span model.

No real data is used: every value is randomly generated from a template. In a template, `#` is a digit, `^` is an
uppercase letter, `<name>` is a named placeholder, and `<name*n>` expands that placeholder `n` times.
"""

import random
import re
import string
from collections.abc import Callable, Iterator
from itertools import islice

from feedmart.llm.semi_markov import Example, Span
from feedmart.llm.span_features import luhn_sum

# Entries are (kind, context prefixes, value templates). An empty prefix means the value can appear without context.
_PII_TEMPLATES = (
    (
        "email",
        "|||email: |write to |contact |mailto:|from: ",
        "<word>@<host>|<word>.<word>@<host>|<word>.##@<host>|<word>.#@<host>|<word>_<word>##@<host>|<word> @ <host>"
        "|<word>+<word>@<host>|<word> [at] <word> [dot] <domain>|<word>(at)<word>(dot)<domain>"
        "|<word>.<word> at <word> dot <domain>|<word> at <word> dot <domain>",
    ),
    (
        "ip",
        "|||ip |host |address: |from ",
        "<ip>|<ip>|<ip>|<hex*4>:<hex*4>:<hex*4>:<hex*4>:<hex*4>:<hex*4>:<hex*4>:<hex*4>|2001:<hex*3>::<hex*4>:<hex*4>",
    ),
    ("card", "||card |card number: |visa |paid with ", "<card>"),
    (
        "phone",
        "||call |phone: |tel. |mobile |fax |call me on ",
        "+# (###) ###-####|+# ### ### ####|+## ## #### ####|+## ### #######|+### ## ### ####|+###########"
        "|(###) ###-####|###-###-####|###.###.####|0# ## ## ## ##|0### ### ####",
    ),
    (
        "national_id",
        "|ssn |SSN: |social security number |national insurance number ",
        "###-##-####|^^ ## ## ## ^",
    ),
    (
        "iban",
        "|iban |IBAN: |account |pay to ",
        "^^## #### #### #### #### ##|^^## ^^^^ #### #### #### ##|^^<digit*20>",
    ),
    (
        "secret",
        'token = "|token=|token: |secret = "|secret: |password = "|password: |password=|api_key = "|api_key=|Bearer ',
        "<hex*18>|<hex*32>|<hex*40>|<hex*64>|<any*20>#|<any*39>#|<Word>##<any*4>|<letter*16>|<letter*32>",
    ),
    (
        "secret",
        "||key |access key: ",
        "AKIA<capital*16>|AKIA<upper*16>|ghp_<any*36>|sk-<any*32>|sk-<letter*32>",
    ),
    (
        "person",
        "Mr. |Mrs. |Ms. |Dr. |Prof. |Mr |Dr |my name is |Name: |Dear |Regards, "
        "|Contact |Herr |Frau |Monsieur |Madame |Señor |Señora ",
        "<Word> <Word>|<Word> <Word>|<Word> ^. <Word>|<Word> <Word>-<Word>",
    ),
    (
        "address",
        "|lives at |address: |ship to ",
        "<count> <Word> <street>|<count> <Word> <Word> <street>",
    ),
    ("birth_date", "born |born on |date of birth: |DOB: |birthday ", "<date>"),
)
# Hard negatives that resemble PII, as (context prefixes, value templates).
_NON_PII_TEMPLATES = (
    (
        "|on |since |updated |published: |copyright ",
        "<date>|<year>|<year>-<year>|##:##|##:##:##",
    ),
    (
        "|version |Version |v|release |section |CC BY-NC |License, version ",
        "#|#.#|#.##|#.#.#|##.#.##|#.#.####.###",
    ),
    (
        "||page |about |No. |total: |$",
        "<count>|<count>|#,###|##,###,###|###.##|##%|<count> <word>|<count> <Word>|#-##",
    ),
    (
        "|order |invoice |id=|ISBN |ref ",
        "<digit*6>|<digit*9>|<digit*12>|<no_card>|<no_card>|978-#-###-#####-#|^^-####",
    ),
    (
        '|commit |sha256: |checksum = "|build ',
        "<hex*7>|<hex*32>|<hex*40>|<hex*8>-<hex*4>-<hex*4>-<hex*4>-<hex*12>",
    ),
    (
        "|see |follow ",
        "https://<host>/<word>/<count>|@<word>|<word>#|<word>_#.<domain>|3##.###.##.9##|### ## ### #",
    ),
    (
        "the |a |my |",
        "<cue> <word> <word>|<cue>. <Word> <word>|<cue>, <word>|<cue> is <word>|<cue>. <Word>.",
    ),
    (
        "",
        "Dear <word>|Dear <Word>,|Name: <word>|Dr. <Word> <word>|Ms <word>|at <word>|dot <word>",
    ),
    (
        "|the |in ",
        "<Word> <Word>|<Word> <Word> <Word>|<upper*3>|<word><Word>|Contact <word>|<word> <word> <word>",
    ),
    (
        "",
        "<Word> <Word>. <Word> <word>|<Word>. <Word> <word>|<Word> <Word> <Word> <Word> <Word>",
    ),
    ("on |on |since |until |from ", "<date>"),
)
# The preceding line is what distinguishes a standalone name from a heading.
_SIGN_OFFS = (
    "Kind regards|Best regards|Regards|Sincerely|Yours sincerely|Cordialement|Saludos"
)
_NAMES_AND_HEADINGS = "<Word> <Word>|<Word> <Word>|<Word> <Word>-<Word>"
_FUNCTION_WORDS = "the of and to in a is that it for on was as with be by at from or an de la que der die und".split()
_MONTHS = "January February March April May June July August September October November December".split()
_STREET_SUFFIXES = "Street Road Avenue Lane Drive Boulevard Way St Rd Ave".split()
_CUE_WORDS = (
    "name token secret password dot dear regards card phone address account".split()
)
_PLACEHOLDER_REGEX = re.compile(r"[#^]|<(\w+)(?:\*(\d+))?>")


def generate_synthetic_examples(count: int, seed: int = 0) -> list[Example]:
    """Generate lines mixing random words, PII and hard negatives. Some are uppercased or contain symbol noise."""
    return list(islice(_ExampleGenerator(random.Random(seed)).lines(), count))


class _ExampleGenerator:
    def __init__(self, rng: random.Random):
        self._draw = rng
        self._parts: dict[str, Callable[[], str]] = {
            "#": lambda: rng.choice(string.digits),
            "^": lambda: rng.choice(string.ascii_uppercase),
            "digit": lambda: rng.choice(string.digits),
            "hex": lambda: rng.choice("0123456789abcdef"),
            "capital": lambda: rng.choice(string.ascii_uppercase + string.digits),
            "upper": lambda: rng.choice(string.ascii_uppercase),
            "letter": lambda: rng.choice(string.ascii_letters),
            "any": lambda: rng.choice(string.ascii_letters + string.digits),
            "word": lambda: "".join(
                rng.choices(
                    string.ascii_lowercase, k=rng.choice((2, 3, 4, 5, 6, 8, 11, 17))
                )
            ),
            "Word": lambda: self._fill("<word>").title(),
            "cue": lambda: rng.choice(_CUE_WORDS),
            "street": lambda: rng.choice(_STREET_SUFFIXES),
            "month": lambda: rng.choice(_MONTHS),
            "domain": lambda: rng.choice(
                ("com", "org", "net", "edu", "io", "de", "fr")
            ),
            "count": lambda: str(rng.randrange(1, 10 ** rng.randint(1, 4))),
            "year": lambda: str(rng.randint(1930, 2030)),
            "ip": lambda: ".".join(str(rng.randrange(256)) for _ in range(4)),
            "host": lambda: self._one_of(
                "<word>.<domain>|<word>.<word>.<domain>|<word>#.<word>.<domain>"
            ),
            "date": lambda: self._one_of(
                "<year>-0#-1#|0#/1#/<year>|2#.0#.<year>|1# <month> <year>|<month> #, <year>"
            ),
            "card": lambda: self._card(0),
            "no_card": lambda: self._card(rng.randint(1, 9)),
        }

    def lines(self) -> Iterator[Example]:
        while True:
            yield self.line()
            next_block = self._draw.choices(
                ("none", "signature", "heading", "paragraph"), (20, 1, 1, 2)
            )[0]
            if next_block == "signature":
                name = self._one_of(_NAMES_AND_HEADINGS)
                yield self._one_of(_SIGN_OFFS) + self._one_of("|,"), []
                yield name, [Span("person", 0, len(name))]
            elif next_block == "heading":
                yield self._one_of(
                    f"<Word> <Word>|<Word>{' <Word>' * self._draw.randint(2, 8)}"
                ), []
            elif next_block == "paragraph":
                yield "", []
                yield self._one_of(
                    f"{_NAMES_AND_HEADINGS}|<Word>{' <word>' * self._draw.randint(1, 20)}."
                ), []

    def line(self) -> Example:
        rng, text, spans = self._draw, "", []
        style = rng.choices(("plain", "shouted", "strewn"), (8, 1, 1))[0]
        fragments = [
            generate()
            for generate in [self._filler] * rng.randint(0, 6)
            + [self._value] * rng.randint(1, 3)
        ]
        for kind, prefix, value in rng.sample(fragments, len(fragments)):
            noise = {
                "plain": rng.choice(("", "", "", ",", ".")),
                "shouted": "!!",
                "strewn": rng.choice("#$%&*") * 3,
            }
            if kind:
                spans.append(Span(kind, len(text + prefix), len(text + prefix + value)))
            text += prefix + value + '"' * prefix.endswith('"') + noise[style] + " "
        return text.upper() if style == "shouted" else text, spans

    def _filler(self) -> tuple[None, str, str]:
        return (
            None,
            "",
            self._one_of(
                f"<word>|<word>|<word>|<word>. <Word>|{self._draw.choice(_FUNCTION_WORDS)}"
            ),
        )

    def _value(self) -> tuple[str | None, str, str]:
        rng = self._draw
        kind, prefixes, templates = (
            rng.choice(_PII_TEMPLATES)
            if rng.random() < 0.6
            else (None, *rng.choice(_NON_PII_TEMPLATES))
        )
        return kind, rng.choice(prefixes.split("|")), self._one_of(templates)

    def _one_of(self, templates: str) -> str:
        return self._fill(self._draw.choice(templates.split("|")))

    def _fill(self, template: str) -> str:
        def expand_placeholder(match: re.Match) -> str:
            return "".join(
                self._parts[match[1] or match[0]]() for _ in range(int(match[2] or 1))
            )

        return _PLACEHOLDER_REGEX.sub(expand_placeholder, template)

    def _card(self, checksum_offset: int) -> str:
        number = self._one_of(
            "<digit*15>|<digit*15>|<digit*14>|#### #### #### ###|####-####-####-###|#### ###### ####"
        )
        return number + str(
            (checksum_offset - luhn_sum(re.sub("[ -]", "", number) + "0")) % 10
        )
