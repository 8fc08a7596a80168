"""Generate a small labelled dataset to bootstrap the PII tagger. All names, numbers and keys are synthetic.

The examples cover English sentences, forms, configuration and JSON, including hard negatives that resemble PII. Add
labelled lines from your own corpus to support other languages and styles.
"""

from __future__ import annotations

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from airstrata.llm.pii_words import SECRET_SUFFIXES, WORD_CLASSES

LABELLED_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"

# `[a|b]` picks one alternative. `<slot>` expands to a slot template below or a word of that class, capitalised if the
# slot name is. Slots listed in `_KIND_BY_SLOT` produce labelled spans.
_PII_TEMPLATES = (
    "[|<Small> <words> |<words> <small> ]<Honorific>[.|] [<name>|<name>|<surname>][| <small> <words>| <speaks>|,]",
    "[My|my|His|Her|The <person>'s] [|full ]name [is|was] <name>",
    "[I am|I'm|This is|It was] <known_name>[|, <words>| from <title>]",
    "[<Greeting>|<Greeting>|<Word> <greeting>][|,] [<name>|<first_name>][,|!|]",
    "[<Person>|<person>|<Person> name|Full name|From|To|<Done by>]: <name>",
    "[|<Small> |<small> ][<person>|<Person>][|,] <name>[|,] <small> <words>",
    "[|<Weekday> |<Weekday>, |<Small> <word>, ]<name> <speaks> [<small>|<word>|that] <words>",
    '"<Word> <words>," <speaks> <name>',
    "[|Please |We |I |<words> <small> ][<spoken to>|<Spoken to>] <name> [<small> <words>|on <Weekday>|<word>]",
    "[<Done by>|<Small> <word> was <done by>] by <name>",
    "[According to|spoke to|spoke with|on behalf of|belongs to|an interview with] <name>",
    "<name>[ was| has been| is|,] [<befalls>|born] [on <Weekday>|in <title>|<small> <words>]",
    "<name>[, <age>,| (<age>)] <words>",
    "[|<Small> <words> |<words> <small> |<Word> ]<known_name>[|,|'s] [<small> <words>|<words>|and <known_name>]",
    "<words> <small> <known_name>",
    '[{|, |]"[<person>|name]":[| ]"<name>"[,|}]',
    '[<person>|name][=| = ]"<name>"',
    "[lives|living|located|resides|<word>|us] [at|at|to|on|is] <street>[|, <title>| in <title>|, <title> <postcode>]",
    "[Address:|address:|Ship to:|<known_name>,|<Small> <words> <small>|] <street>[|, <title>|, <Dwelling> <age>]",
    '"[address|street|<word>]":[| ]"<street>[|, <title>]"',
    "[<phone>|<Phone>][|:|.| me at| us on| her on| him at| number is| is] <local_phone>",
    '"[<phone>|<phone>_number]":[| ]"<local_phone>"',
    "[<words> <small> |<phone>=|<known_name>, ]<grouped_phone>",
    "[SSN|ssn|<identity> number|<Identity> No.|<Identity>|Social Security number][:| is|] <id_number>",
    '["<identity>":"<id_number>"|"<identity>": "<id_number>"|<identity>=<id_number>|<words> <grouped_id>]',
    "[<birth>|<Birth>|DOB|D.O.B.|Date of birth|Date of Birth|was born][:| on| is|] <birth_date>",
    '["<birth>":"<birth_date>"|"<birth>": "<birth_date>"|<birth>=<birth_date>|born in <Word> on <birth_date>]',
    *[
        '[|export |set |const |--|?|&]<key>[=| = |: |:][<secret>|"<secret>"|"<secret>"|\'<secret>\']'
    ]
    * 3,
    "[|export |--|user=<word> ]<key>[=| = |: ][<password>|\"<password>\"|'<password>']",
    '[{|, |]["<key>":"<secret>"|"<key>": "<secret>"|\'<key>\': \'<secret>\'|"<key>":"<password>"][,|}]',
    "[Authorization: Bearer|Bearer|<small> <key>|<small> <key> is|--<key>] <secret>",
    "[<Small>|<small>] [|<word> ][password|passphrase|<key>] [is|was|to] <password>",
    "<words> <issued_secret>",
)
_NON_PII_TEMPLATES = (
    "[released|updated|on|since|dated|due|Date:|Published|<words> on|<words> <small>] <date>",
    "[version|Version|release|section|page|<word>] <version>",
    "[order|item|serial|total|about|invoice|ticket|<word>][| number| no.|:| number is] [<digits>|<reference>]",
    "[<digest>|<Digest>][ |: |=| is |:]<hex>",
    '"[<digest>|id|<word>]":[| ]["<hex>"|"<date>"|"<title>"|<digits>|"<word>"]',
    "[<Small>|<small>] [<key>|<person>|<phone>|<road>|<birth>|<identity>|address] [is|was|of|and|to|<word>] <words>",
    '<key>[=|: | = ][true|None|null|<digits>|<word>|""|"<word>"|<word>.<word>(<word>)|$<setting>|<word>_<word>]',
    '[|export ]<setting>[=|: | = ][<digits>|<word>|<word><age>|"<title>"|<version>|/<word>/<word>/<word>|<reference>]',
    "[<small>|<Small>|<words> <small>] [<title>|<organisation>] [<small>|<word>] <words>",
    "[|<Small> |<Greeting> |<spoken to> |<spoken to> the |<done by> by ]<organisation>"
    "[|,| <speaks>| <small>] <words>",
    "<title> [<small>|<word>|was <word>] <words>",
    "[<person>|<Person>|<spoken to>|<greeting>|<Greeting>|<speaks>] [<words>|<small> <words>]",
    "[<Small>|<Word>|<Small> <word>|<Small> <person>] [<speaks>|was <befalls>] <small> <words>",
    "[<small>|<person>|<road>|<word>|<spoken to>|<particle>][.|!|?] <title>",
    "[<Road>|<Particle>|<Small>][.|,|] [<Word>|<word>] <words>",
    "[|<small> ][<digits>|<version>|<age>] [<title>|<words>|<organisation>|<Month>|<word> <road>]",
    "[on|since|by|next] [<Weekday>|<Month>][|, <title>]",
    "<Word> [<particle>|<small>|<particle> <particle>] <title>",
    "[<international>|<word>.<age>@<word>.<word>|https://<word>.<word>/<hex>|<word><word><word><word>]",
    "<words> <small> [^^|^^^|^^ ^^-^^|^^^ <title>|^.] [<version>|<words>|<Word>]",
    "[<word>|<Word>] <particle> [<particle>|<word>] [<particle>|<word>]",
    "[<Given>|<word> <given>|<small> <given>|<Word> <particle> <given>] [<small>|<particle>|<word>|<word>] <words>",
    "[|<small> ]<heading>",
    "<echo>",
)
_KIND_BY_SLOT = {
    **dict.fromkeys(("name", "known_name", "first_name", "surname"), "name"),
    **dict.fromkeys(("secret", "password", "issued_secret"), "secret"),
    **dict.fromkeys(("local_phone", "grouped_phone"), "local_phone"),
    **dict.fromkeys(("id_number", "grouped_id"), "id_number"),
    **{"street": "street", "birth_date": "birth_date"},
}
_DAY_TEMPLATE = "[#|1#|2#]"
_DATE_TEMPLATE = f"[YEAR-0#-1#|[0#|1#|#]/{_DAY_TEMPLATE}/YEAR|1#.0#.YEAR|{_DAY_TEMPLATE}[||th] <Month> YEAR|<Month> {_DAY_TEMPLATE}[||th], YEAR]"
# `#` expands to a random digit and `^` to a random uppercase letter.
_SLOT_TEMPLATES = {
    "name": "[<Given>|<Word>] [||||^. |<Given> |<particle> ]<family>",
    "known_name": "<Given> [|||||^. |<Given> |<particle> ]<family>",
    "first_name": "<Given>",
    "surname": "<family>",
    "family": "[<Word>|<Word>|<Word>|<Word>|<Word>|<Word>-<Word>|O'<Word>|Mc<Word>|<Given>]",
    "street": "[#|##|###|####|##^|###^] [<Word>|<Word>|<Word> <Word>|<Given>|<Body>|<Word> <Word>|<Word> ##th] <Road>",
    "local_phone": "[(###) ###-####|###-###-####|###.###.####|### ### ####|0### #######|0#### ######|0## #### ####]",
    "grouped_phone": "[(###) ###-####|###-###-####]",
    "id_number": "[###-##-####|###-##-####|### ## ####|#########|^########|^^######^]",
    "grouped_id": "###-##-####",
    "birth_date": _DATE_TEMPLATE.replace("YEAR", "19##"),
    "secret": "[<hex>|<random>|<random>|<word>_<random>|<word>-<random>"
    "|<random>/<random>|<random>.<random>|AKIA<caps>]",
    "issued_secret": "[sk-<random>|ghp_<random>|sk_live_<random>|AKIA<caps>]",
    "password": "[<Word>|<word>|^#<word>][#|##|####|!#|#<Word>|#<word>#|_##|@##|-<word>-##]",
    "caps": "[^|^|#]" * 16,
    "date": _DATE_TEMPLATE.replace("YEAR", "[20|20|19]##"),
    "version": "[#|#.#|#.#.#|##|###.##.###.##|##.###.#.###]",
    "digits": "[#|##|####|######|#########|################|##-##|####-####|#,###|##:##]",
    "reference": "[^^-####|^########|^^^-####-###|###-#-##-######-#]",
    "age": "##",
    "postcode": "[#####|^^ #####|^^# #^^]",
    "setting": "[<word>|<word>_<word>|^^^_^^^^|<word><Word>]",
    "title": "[<Word>|<Word>|<Word> <Word>|<Word> <Word> <Word>]",
    "organisation": "[<Word>|<Person>|<Word> <Word>|<Body>|<Person> <Body>|<Word> <Body>|<Word> <Given>] <Body>",
    "international": "[+# (###) ###-####|+## ### #######]",
}
_WORDS_BY_CLASS = {name: words.split() for name, words in WORD_CLASSES.items()}
_LETTERS = string.ascii_lowercase * 4 + "äéèñöü"
_WORD_ENDINGS = (*[""] * 16, *",,,....:!?;")
_NOISE = ("!!", "***", "###", "%%%", "$$$", "&&&", " |")


def generate_training_examples(
    spark: SparkSession, num_lines: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate PII and non-PII example lines with `text` and `spans` (`kind`, `start` and exclusive `end`) columns."""
    rng = random.Random(seed)
    return spark.createDataFrame(
        pa.Table.from_pylist([_line(rng) for _ in range(num_lines)]), LABELLED_SCHEMA
    )


def _line(rng: random.Random) -> dict:
    text = f"{_random_filler(rng)} ".lstrip()
    spans = []
    for idx, part in enumerate(
        re.split(
            "[<>]",
            _resolve_alternatives(rng, rng.choice(_PII_TEMPLATES + _NON_PII_TEMPLATES)),
        )
    ):
        value = _fill_template(rng, f"<{part}>" if idx % 2 else part)
        if idx % 2 and part in _KIND_BY_SLOT:
            spans.append(
                {
                    "kind": _KIND_BY_SLOT[part],
                    "start": len(text),
                    "end": len(text + value),
                }
            )
        text += value
    text = f"{text}{_random_ending(rng)} {_random_filler(rng)}".rstrip()
    return {
        "text": text.upper() if rng.random() < (0.03 if spans else 0.1) else text,
        "spans": spans,
    }


def _resolve_alternatives(rng: random.Random, template: str) -> str:
    while "[" in template:
        template = re.sub(
            r"\[([^][]*)]", lambda match: rng.choice(match[1].split("|")), template
        )
    return template


def _random_word(rng: random.Random) -> str:
    return "".join(rng.choices(_LETTERS, k=rng.randint(2, rng.choice((8, 8, 12, 20)))))


def _random_ending(rng: random.Random) -> str:
    return rng.choice(_WORD_ENDINGS) + (
        rng.choice(_NOISE) if rng.random() < 0.15 else ""
    )


def _random_filler(rng: random.Random) -> str:
    num_words = rng.choice((0, 0, 0, 1, 2, 3, 5))
    title_case_prob = rng.choice((0.1, 0.1, 0.2, 0.6))
    words = [
        _random_slot_value(rng, "small") if rng.random() < 0.3 else _random_word(rng)
        for _ in range(num_words)
    ]
    return " ".join(
        (word.title() if rng.random() < title_case_prob else word) + _random_ending(rng)
        for word in words
    )


def _random_slot_value(rng: random.Random, slot: str) -> str:
    def random_string(alphabet: str, *lengths: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.choice(lengths)))

    if slot[0].isupper():
        return _random_slot_value(rng, slot.lower()).capitalize()
    if slot in _WORDS_BY_CLASS:
        return rng.choice(_WORDS_BY_CLASS[slot])
    match slot:
        case "word":
            return _random_word(rng)
        case "words":
            return " ".join(_random_word(rng) for _ in range(rng.randint(1, 3)))
        case "heading":
            return " ".join(
                _random_word(rng).title() for _ in range(rng.randint(3, 12))
            )
        case "echo":
            word = _random_slot_value(
                rng,
                rng.choice(("Road", "Honorific", "Given", "Word", "Small", "digits")),
            )
            return " ".join([word + rng.choice(("", "."))] * rng.randint(3, 6))
        case "hex":
            return random_string("0123456789abcdef", 16, 24, 32, 40, 40, 64)
        case "random":
            return random_string(
                string.ascii_letters + string.digits, 12, 16, 20, 24, 32, 40
            )
        case "key":
            name = rng.choice(
                ("", "", "api_", "access_", f"{_random_word(rng)}_")
            ) + rng.choice(SECRET_SUFFIXES)
            return rng.choice(
                (
                    name,
                    name,
                    name.upper(),
                    name.title().replace("_", ""),
                    name.replace("_", "-"),
                )
            )
    return _fill_template(rng, _resolve_alternatives(rng, _SLOT_TEMPLATES[slot]))


def _fill_template(rng: random.Random, template: str) -> str:
    def expand_placeholder(match: re.Match) -> str:
        alphabet = string.digits if match[0] == "#" else string.ascii_uppercase
        return _random_slot_value(rng, match[1]) if match[1] else rng.choice(alphabet)

    return re.sub(r"<([^>]*)>|[#^]", expand_placeholder, template)
