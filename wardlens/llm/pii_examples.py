"""Template-based synthetic training data for the PII tagger, used when no labelled text exists.

All people and addresses are fictitious, built from name lists or random syllables. The same
syllables also generate companies, products, places and whole sentences, so the tagger learns the
shape of PII, its surrounding context, and that repeated mentions share a label.
"""

import random
import re
import string

from wardlens.llm.skip_chain import Span
from wardlens.llm.word_classes import CLASSES, STREET_SUFFIXES


def _parse_templates(text: str) -> list[str]:
    return [template.strip(" \n").replace("¶", "\n") for template in text.split("|")]


# Templates in English, German, French and Spanish, with ¶ marking a line break. A slot names a
# word class or a value produced by `_ExampleGenerator`. A capitalized slot capitalizes its value.
# In these templates, every name refers to a person:
_INTRODUCTION_TEMPLATES = _parse_templates("""
    {Title}. {name} {words}. | {Words} {Title}. {name}. | {Words} {Title} {name} {words}.
    | {Title} {name} {act} {words}. | {Greeting} {name},¶{Words}. | {Greeting} {name}, {words}!
    | {Greeting} {Title} {name}, | {Greeting},¶{name}¶ | Kind {greeting}, {name}¶ | {Field}: {name}¶
    | {Role}: {name}¶ | {Role} {field}: {name}, {words}. | From: {full}¶ | To: {full} <{mailbox}>¶
    | My name is {name}. | {Words}, my name is {name} and {words}. | {Words} {mailbox} {words}.
    | {Function} {role} {name} {words}. | {Words} our {role}, {name}, {words}.
    | {Words} my {role} {name}. | {Words} a {role} named {name} {words}.
    | Mein Name ist {name}. | Ich heiße {name} und {words}. | Sehr geehrte Frau {name},¶
    | Je m'appelle {name}, {words}. | {Words} M. {name} {words}. | Me llamo {name} y {words}.
    | Mi nombre es {name}. | {Words} {Title} {Title}. {name} {words}.
""")
# Here a full name refers to a person, but a company, product or place can fill the same slot:
_MENTION_TEMPLATES = _parse_templates("""
    {who} {act} {words}. | {who} {words}. | {Words} {who}. | {Words} {who} {words}.
    | {Words} {function} {who}, {words}. | {Words}, {who} {act} {words}. | {who}'s {words}.
    | "{Words}," {act} {who}. | {who}, {number}, {words}. | {Words} by {who} {words}.
    | {Words} {who} and {full} {words}. | {Words} with {who} on {Calendar}.
    | {Function} {who} {words}? | {who} ({words}) {words}. | {Words} in {Place}, {who} {words}.
    | {Words} to {who} at {thing}. | {Role} {full} {words}. | {Word} {full} {words}.
    | {Word}: {who}¶ | {Words}: {who}, {full}.
""")
_ADDRESS_TEMPLATES = _parse_templates("""
    {Words} {act} at {address}. | {Words} at {address}, {Place}. | {Words} to {address} {words}.
    | Address: {address}¶ | {full}¶{address}¶{Word} {postcode}¶ | {Words} {address} in {Word}.
    | {Words} {full}, {address}, {postcode} {Word}. | {address} {words}. | {Words} is {address}.
    | {Words} {act} in {address} in {Place}. | {Words} in der {address} {words}.
    | Adresse : {address}, {postcode} {Place}¶ | {Words} au {address} à {Word}.
    | {Words} en {address}, {Word}. | {Words} en la {address} {words}. | {Word}: {address}, {Word}¶
""")
_NEGATIVE_TEMPLATES = _parse_templates("""
    {Words}. | {Words}, {words}. | {Word} {act} {words}. | {Institution} {act} {words}.
    | {Words} {number} {words}. | {Words} on {number} {Calendar} {year}. | {Word} {number} {words}.
    | {Words} {Word} {number}, {words}. | {Words} {number} {Word} {Word} {words}. | {Word} {Word}¶
    | {Words} the {street} {words}. | {Words} {Word} {Street} {words}. | {Words} {number} {street}.
    | {Words} {street_first} {words}. | {Greeting} {Role}, {words}. | {Greeting} {Institution},¶
    | {Greeting} {words}. | {Greeting}, {words}. | The {role} {act} {words}.
    | {Role} {Word} {words}. | {Field}: {words}¶ | {Word}: {Words}¶
    | {Words} the {title} {words}. {Words}.
    | {Words} {role}. {Words}. | {Word} {Function} {Word} {Word}¶ | {Words} in {Place} {words}.
    | {Word} (c) {year} {thing}. {Words}. | {Words} the {thing}, {Word} {number}.{number}.
    | Der {Word} {word} die {Word} {function} {Word}. | {Words} {word}@{word}.org {words}.
""")

_SLOT_PATTERN = re.compile(r"\{(\w+)\}")
_ONSETS = ["", *"bcdfghjklmnprstvwz", *"br ch cl gr pr sch sh st th tr".split()]
_RIMES = [*"aaeeiioouéüñ", *"ai an ar el en er es ie in ing on or ou ung".split()]
_SLOT_VALUES = CLASSES | {"ending": STREET_SUFFIXES, "letter": string.ascii_lowercase}
_NUMBER_RANGES = {
    "number": (range(1, 10), range(10, 100), range(100, 1000)),
    "house": (range(1, 10), range(10, 100), range(100, 1000), range(1000, 4000)),
    "year": (range(1000, 2040),),
    "postcode": (range(10_000, 100_000),),
}

# Sampling weights for each slot in gibberish text, followed by templates for unusual sentence starts.
_NOISE_SLOT_WEIGHTS = {
    "word": 60,
    "function": 20,
    "particle": 10,
    "code": 2,
    "house": 2,
    "given": 2,
}
_NOISE_SLOT_WEIGHTS |= dict.fromkeys(
    ("family", "street", "street_first", "role", "title", "act"), 1
)
_PREFIX_TEMPLATES = """{Letter}. | {Letter}. | {WORD} {word}. | {WORD}, {word}. | {Word} de la, | {word}
    | {word} {particle} | {Word} {particle} {function}"""

LabelledFragment = tuple[str, str | None]


def generate_annotated_examples(
    count: int, seed: int = 0
) -> tuple[list[str], list[list[Span]]]:
    """Generate `count` short texts and their PII spans. About half of the texts contain no PII."""
    rng, texts, spans = random.Random(seed), [], []
    for _ in range(count):
        texts.append("")
        spans.append([])
        for fragment, kind in _ExampleGenerator(rng).text():
            if kind:
                spans[-1].append((kind, len(texts[-1]), len(texts[-1]) + len(fragment)))
            texts[-1] += fragment
    return texts, spans


class _ExampleGenerator:
    """Generates one text, which may mention the same person and non-person entity several times."""

    def __init__(self, rng: random.Random) -> None:
        self.draw = rng
        self.case = rng.choices((str, str.lower, str.upper), (45, 4, 1))[0]
        self.given, self.family = self._name("given"), self._name("family")

    def text(self) -> list[LabelledFragment]:
        rng = self.draw
        if rng.random() < 0.3:
            return [(self._gibberish(), None)]
        sentences = [self._filled(_NEGATIVE_TEMPLATES) for _ in range(rng.randrange(3))]
        for entity in (self._thing(), self._word().title()):
            sentences += [
                self._filled(_MENTION_TEMPLATES, (entity, None))
                for _ in range(rng.randrange(3))
            ]
        if rng.random() < 0.3:
            sentences.append(self._filled(_ADDRESS_TEMPLATES))
        if rng.random() < 0.6:
            full_mention = (self._full_name(self.given, self.family), "name")
            is_known_name = self.given.lower() in CLASSES["given"]
            templates = (
                _MENTION_TEMPLATES
                if rng.random() < (0.6 if is_known_name else 0.3)
                else _INTRODUCTION_TEMPLATES
            )
            sentences.append(self._filled(templates, full_mention))
            introduced_names = " ".join(
                fragment.title() for fragment, kind in sentences[-1] if kind
            )
            for partial_name in rng.choices(
                (self.given, self.family), (1, 2), k=rng.randrange(3)
            ):
                if partial_name in introduced_names:
                    sentences.append(
                        self._filled(_MENTION_TEMPLATES, (partial_name, "name"))
                    )
        rng.shuffle(sentences)
        fragments = (
            fragment for sentence in sentences for fragment in (*sentence, (" ", None))
        )
        return [(self.case(text), kind) for text, kind in fragments]

    def _filled(
        self, templates: list[str], mention: LabelledFragment = ("", None)
    ) -> list[LabelledFragment]:
        segments = _SLOT_PATTERN.split(self.draw.choice(templates))
        fragments = [(segments[0], None)]
        for slot, literal in zip(segments[1::2], segments[2::2]):
            (text, kind), *rest = (
                [mention] if slot == "who" else self._filling(slot.lower())
            )
            fragments += [
                (text.capitalize() if slot.istitle() else text, kind),
                *rest,
                (literal, None),
            ]
        return fragments

    def _filling(self, slot: str) -> list[LabelledFragment]:
        match slot:
            case "name":
                full_name = self._full_name(self.given, self.family)
                abbreviated_name = (
                    f"{self._one_of('{Letter}. | {Letter}. {Letter}.')} {self.family}"
                )
                variants = (
                    full_name,
                    self.given,
                    self.family,
                    self.family.upper(),
                    abbreviated_name,
                )
                return [(*self.draw.choices(variants, (8, 3, 4, 3, 1)), "name")]
            case "full":
                return [
                    (
                        self._full_name(self._name("given", 0.8), self._name("family")),
                        "name",
                    )
                ]
            case "mailbox":
                return [
                    (f"{self.given}.{self.family}".lower(), "name"),
                    ("@example.org", None),
                ]
            case "address":
                return [(self._address(), "address")]
            case "thing":
                return [(self._thing(), None)]
            case "words":
                return [(self._words(self.draw.randint(1, 5)), None)]
        return [(self._word_of(slot), None)]

    def _word_of(self, slot: str) -> str:
        if slot in _SLOT_VALUES:
            return self.draw.choice(_SLOT_VALUES[slot])
        if slot in _NUMBER_RANGES:
            return str(self.draw.choice(self.draw.choice(_NUMBER_RANGES[slot])))
        if slot == "code":
            alphabet = self.draw.choice(
                (string.digits, string.hexdigits, "0123456789.-")
            )
            return "".join(self.draw.choices(alphabet, k=self.draw.randint(6, 20)))
        return self._word()

    def _one_of(self, templates: str) -> str:
        def fill_slot(slot_match: re.Match) -> str:
            word = self._word_of(slot_match[1].lower())
            if slot_match[1].isupper():
                return word.upper()
            return word.title() if slot_match[1].istitle() else word

        return _SLOT_PATTERN.sub(
            fill_slot, self.draw.choice(templates.split("|")).strip()
        )

    def _name(self, word_class: str, known_name_prob: float = 0.5) -> str:
        # Without capitalization cues, only names from the word lists are distinguishable from other words.
        if self.case is not str:
            return self._word_of(word_class).title()
        slots = self.draw.choices(
            (word_class, "word"), (known_name_prob, 1 - known_name_prob), k=2
        )
        name, second_name = (self._word_of(slot).title() for slot in slots)
        prefix = (
            self.draw.choice(("O'", "D'", "Mc", "Mac"))
            if word_class == "family"
            else ""
        )
        return self.draw.choices(
            (name, f"{name}-{second_name}", prefix + name), (8, 1, 1)
        )[0]

    def _full_name(self, given: str, family: str) -> str:
        if self.case is not str or self.draw.random() < 0.75:
            return f"{given} {family}"
        middle = self._one_of(
            "{Letter}. | {Given} | {particle} | {Family} | van der | de la"
        )
        variants = [(given, middle, family)] * 3 + [(given, family.upper())]
        if family.lower() in CLASSES["family"]:
            variants.append((f"{given[0]}.", family))
        return " ".join(self.draw.choice(variants))

    def _address(self) -> str:
        return self._one_of("""
            {house} {Word} {Street} | {house} {Word} {Street} | {house} {Word} {Word} {Street}
            | {house} {Family} {Street} | {house} {Place} {Word} {Street} | {house} {Given} {Street}
            | {house} {Institution} {Street} | {house}{LETTER} {Word} {Street}
            | {house} {Place} {number}th {Street} | {house} {Word} {Street}, {Unit} {number}
            | {Word}{ending} {number} | {Word}{ending} {number}{letter} | {Word}str. {number}
            | {Word}er Straße {number} | {Given}-{Family}-{Ending} {number}
            | {number} {street_first} {Word} | {number} {street_first} {particle} {Word}
            | {number}, {street_first} de la {Word} | {number} avenue {Given} {Word}
            | {number} boulevard des {Word} | {Street_first} {Word} {number}
            | {Street_first} {particle} {Word}, {number} | {street_first} {Word} {Word} {number}
        """)

    def _thing(self) -> str:
        return self._one_of("""
            {Word} | {Word} | {Word} {Word} | {Word} {Word} | {Word} {Institution} | {WORD} {Word}
            | {Word} {Word} {Institution} | {Place} | {Place} {Word} | {Place} {Institution}
            | {WORD} | {Institution} of {Word} | {Institution} {Word} | {Family} {Institution}
            | {Word}{Word} | {Word} {number} | {Calendar} | {Word}-{Word} | {Given} {Institution}
            | San {Given}
        """)

    def _gibberish(self) -> str:
        """Generate pseudo-language text, sometimes corrupted, in which known names are not PII."""
        rng, words = self.draw, []
        for _ in range(rng.randint(3, 8)):
            slots = rng.choices(
                list(_NOISE_SLOT_WEIGHTS),
                _NOISE_SLOT_WEIGHTS.values(),
                k=rng.choice((1, 2, 5, 12)),
            )
            slots[0] = rng.choice((*[slots[0]] * 3, "given", "function", "letter"))
            sentence = " ".join(map(self._word_of, slots)).capitalize()
            if rng.random() < 0.3:
                sentence = self._one_of(_PREFIX_TEMPLATES) + " " + sentence
            words += (sentence + rng.choice("....,")).split()
        if rng.random() < 0.1:
            words = [word for word in words[:8] for _ in range(rng.randint(2, 6))]
        suffix = rng.choice(
            ("", "", "", " |", rng.choice(string.punctuation) * rng.randint(2, 3))
        )
        text = " ".join(word + suffix + "\n" * (rng.random() < 0.03) for word in words)
        return text.upper() if rng.random() < 0.15 else text

    def _words(self, count: int) -> str:
        return " ".join(
            map(self._word_of, self.draw.choices(("function", "word"), k=count))
        )

    def _word(self) -> str:
        syllables = range(self.draw.choice((1, 2, 2, 3)))
        return "".join(
            self.draw.choice(_ONSETS) + self.draw.choice(_RIMES) for _ in syllables
        )
