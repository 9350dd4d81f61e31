"""Stop words, which are frequent in prose but rare in menus and keyword lists."""

# The most common function words of each language, in lowercase.
STOP_WORDS_BY_LANGUAGE = {
    "de": "als am an auch auf aus bei das dem den der des die ein eine einer er es für hat im in "
    "ist mit nach nicht oder sich sie sind und von war wie wird zu",
    "en": "a about after all an and are as at be been but by can for from had has have he her his "
    "i if in into is it its more not of on or our she so than that the their there they this to "
    "was we were when which who will with would you",
    "es": "a al como con de del el en es este la las lo los más no o para pero por que se su sus "
    "un una y",
    "fr": "à au aux avec ce dans de des du elle en est et il la le les mais ne nous ou par pas "
    "plus pour que qui se son sont sur un une",
}

STOP_WORDS = frozenset(" ".join(STOP_WORDS_BY_LANGUAGE.values()).split())
