"""Common words and stop words for the built-in languages."""

# The most common words in written English, German, French and Spanish, most frequent first.
COMMON_WORDS = {
    "en": "the of and to a in is that it for was on with as be by this are at from he or an not",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es"
    " an er",
    "fr": "de la le et les des en un du une à que est pour qui dans par au sur pas il avec plus ne",
    "es": "de la que el en y a los se del las un por con no una su para es al lo como más o",
}

# Additional function words for the same languages.
_OTHER_FUNCTION_WORDS = {
    "en": "i you we they she his her its their but have has had were will which there if so can",
    "de": "sie ich wir werden wird aus hat dass nach bei um am sind noch wie über aber oder",
    "fr": "ce cette je nous vous ils elle son sa ses sont ont mais ou aux été comme tout",
    "es": "pero sus le ya este esta ha son entre cuando muy sin sobre también me hasta hay",
}

STOP_WORDS = frozenset(
    word
    for words in (*COMMON_WORDS.values(), *_OTHER_FUNCTION_WORDS.values())
    for word in words.split()
)
