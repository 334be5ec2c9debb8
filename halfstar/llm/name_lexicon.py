"""Multilingual lexicon for person name detection: titles, cue words, inflections and scripts.

This is not a list of people to detect. The few given names are only used to infer gender and as
surrogates for each other; callers can pass a much larger table.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    lower,
    regexp_extract,
    substr,
    translate,
    when,
)

FEMALE, MALE = "female", "male"

# Titles that precede a name, keyed by the gender they indicate.
TITLES = {
    FEMALE: "mrs ms miss lady frau mme mlle madame señora sra signora госпожа κυρία"
    " السيدة الدكتورة الأستاذة श्रीमती सुश्री גברת",
    MALE: "mr sir lord herr herrn monsieur señor sr signor господин κύριος"
    " السيد الدكتور الأستاذ श्री מר",
    None: "dr prof doctor professor president senator minister judge captain officer डॉ",
}
# Titles that are conventionally written in lower case.
LOWER_CASE_TITLES = (
    "monsieur madame señor señora signor signora господин госпожа κύριος κυρία"
)
# Chinese, Japanese and Korean honorifics, which follow a name.
HONORIFICS = {
    FEMALE: "女士 小姐 夫人",
    MALE: "先生",
    None: "教授 博士 医生 老师 さん 様 氏 씨 님",
}
# The most common Chinese and Korean surnames, used to find where a name starts in unsegmented text.
HAN_SURNAMES = (
    "王李张刘陈杨黄赵吴周徐孙马朱胡郭何林高罗郑梁谢宋唐许韩邓冯曹彭曾肖田董潘袁蔡蒋余杜叶程魏苏吕丁卢姚沈"
    "張劉陳楊黃趙吳孫馬羅鄭謝許韓鄧馮"
)
HANGUL_SURNAMES = "김이박최정강조윤장임한오서신권황안송"

# Context words that suggest an adjacent capitalised phrase is a person, a thing or a place.
PERSON_VERBS = (
    "said says wrote writes told asked met thanked signed replied explained added died married who"
    " whose sagte schrieb traf dit écrit dijo escribió сказал сказала написал написала"
)
# In caseless scripts, these verbs and the Hindi agent marker also identify name candidates.
CASELESS_VERBS = "قال قالت كتب كتبت אמר אמרה"
AGENT_MARKERS = "ने"
HAN_VERBS = "说 說 表示 告诉 告訴 问道 問道"
HAN_INTRODUCTIONS = "我叫 他叫 她叫 名叫"
GREETINGS = (
    "dear hi hello thanks regards sincerely liebe lieber cher chère querido querida"
)
DETERMINERS = (
    "the a an this our der die das dem den ein eine le la les un une el los las una"
)
PLACE_PREPOSITIONS = "in at near into across im bei à en в"
# Other function words and weekday names, which are not part of a name that follows them.
SENTENCE_OPENERS = (
    "and but or if when while then now as by for from to with after before on of so yet und et"
    " monday tuesday wednesday thursday friday saturday sunday"
)
# Words that start or end the names of places, organisations and works.
NON_PERSON_PREFIXES = (
    "new san santa saint mount lake fort port north south east west united"
)
NON_PERSON_SUFFIXES = (
    "river lake sea ocean mountain mountains valley island islands bay park city county state"
    " street road avenue square bridge station airport hotel church hospital school college"
    " university institute museum library bank company corporation inc ltd group foundation society"
    " association council committee department party club times news press act award prize day war"
    " license licence policy edition software server system reserved"
)

# Common given names by script and gender. A listed name is replaced by another from the same list.
GIVEN_NAMES: Mapping[tuple[str, str], Sequence[str]] = {
    ("latin", FEMALE): (
        "Alice Anna Barbara Carmen Claire Elena Elizabeth Emily Emma Hannah Isabel Jane Jennifer"
        " Jessica Julia Laura Linda Lucía Maria Marie Mary Olivia Patricia Sarah Sophie Susan"
    ).split(),
    ("latin", MALE): (
        "Ahmed Andrew Antonio Carlos Charles Daniel David François George Hans James Javier John"
        " José Joseph Juan Klaus Luis Michael Paul Peter Pierre Richard Robert Thomas William"
    ).split(),
    (
        "cyrillic",
        FEMALE,
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "cyrillic",
        MALE,
    ): "Александр Алексей Андрей Дмитрий Иван Михаил Николай Сергей".split(),
    ("greek", FEMALE): "Αικατερίνη Βασιλική Δήμητρα Ελένη Μαρία Σοφία".split(),
    (
        "greek",
        MALE,
    ): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης".split(),
}

# Inflectional endings that mark gender and case in Russian, Greek and Latin-script Slavic names.
INFLECTION_PATTERN = (
    "(?<=[сц]к)(?:ий|ая|ого|ому|им|ую|ие|их)|(?<=[иь])ей|ой|ом|ем|ым|ых|[аяуюеиыйь]"
    "|ο[ςυ]?|ός|ού|[ηήαά]ς?|(?<=[eo]v)[aá]|(?<=[cs]k)[aiy]"
)
# Suffixes that mark a stem as a surname. Surrogates preserve them.
SURNAME_SUFFIX_PATTERN = "ov|ev|[cs]k|ов|ев|ин|[сц]к"


class Script(NamedTuple):
    """Per-script rules for generating surrogate names: letters to vary, gendered endings, initials."""

    name: str
    letters: str
    female: str = ""
    male: str = ""
    initials: str = ""


SCRIPTS = (
    Script("Latin", "ab", "ia ina ella ette", "o us ard bert"),
    Script("Cyrillic", "аб"),
    Script("Greek", "αβ"),
    Script("Arabic", "ب", "ة"),
    Script("Hebrew", "ב", "ה"),
    Script("Devanagari", "क", "ा ी"),
    Script("Han", "中", "娜 丽 芳 静 婷", "伟 强 磊 军 勇", HAN_SURNAMES),
    Script("Hangul", "가", initials=HANGUL_SURNAMES),
)


def any_of(*word_lists: str) -> str:
    """Build a regex that matches any word in the given space-separated lists."""
    return f"(?:{'|'.join(sorted(set(' '.join(word_lists).split()), reverse=True))})"


def strip_inflection(word: Column) -> Column:
    """Remove the inflectional ending from a name token."""
    return regexp_extract(word, f"(?iu)^(.{{3,}}?|.*)(?:{INFLECTION_PATTERN})?$", 1)


def extract_inflection(word: Column) -> Column:
    """Return the ending that :func:`strip_inflection` removes."""
    return substr(word, length(strip_inflection(word)) + 1)


def normalised_stem(word: Column) -> Column:
    """Return a name token's stem, normalised across grammatical case, gender and capitalisation."""
    lowered = lower(translate(strip_inflection(word), "İıſ", "Iis"))
    return translate(lowered, "ςάέήίόύώ", "σαεηιουω")


def detect_script(word: Column) -> Column:
    """Return the word's ``Script`` as a struct, defaulting to the first in ``SCRIPTS`` (Latin)."""
    structs = [
        F.struct(*(lit(v).alias(k) for k, v in s._asdict().items())) for s in SCRIPTS
    ]
    matches = (
        when(word.rlike(rf"^\p{{Is{s.name}}}"), struct)
        for s, struct in zip(SCRIPTS, structs)
    )
    return coalesce(*matches, structs[0])
