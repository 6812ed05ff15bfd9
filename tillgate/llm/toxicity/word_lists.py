"""Character mappings for text normalization and word lists for the seed lexicon."""

# Cyrillic and Greek letters, small capitals and dotless forms, keyed by the Latin letter they resemble.
# An uppercase letter is listed only if it resembles a different letter than its lowercase form does.
HOMOGLYPHS = {
    "a": "аαɑᴀ",
    "b": "вβʙ",
    "c": "сϲᴄ",
    "d": "ԁᴅ",
    "e": "еεᴇ",
    "g": "ɡɢ",
    "h": "нһΗʜ",
    "i": "іιıɪ",
    "j": "јȷ",
    "k": "кκᴋ",
    "l": "ӏʟ",
    "m": "мΜᴍ",
    "n": "ηΝɴ",
    "o": "оοᴏ",
    "p": "рρᴘ",
    "q": "ԛ",
    "r": "ʀ",
    "s": "ѕꜱ",
    "t": "тτᴛ",
    "u": "υᴜ",
    "v": "νᴠ",
    "w": "ԝωᴡ",
    "x": "хχ",
    "y": "уγΥʏ",
    "z": "ζᴢ",
}

# Leetspeak digits and symbols mapped to the letters they replace. A 1 is decoded as both i and l.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
}

# Abusive words and phrases, keyed by weight. A trailing * matches any suffix.
TERMS_BY_WEIGHT = {
    8.0: (
        "asshole*",
        "bastard*",
        "bitch*",
        "cunt*",
        "dickhead*",
        "fuck*",
        "go die",
        "i will kill you",
        "kill yourself",
        "motherfuck*",
        "piece of shit",
        "scumbag*",
        "shithead*",
        "slut",
        "sluts",
        "wanker*",
        "whore",
        "whores",
        "arschloch*",
        "hurensohn*",
        "wichser*",
        "connard*",
        "connasse*",
        "salope*",
        "gilipollas",
        "hijo de puta",
    ),
    5.0: (
        "cretin*",
        "dimwit*",
        "douchebag*",
        "dumbass*",
        "go to hell",
        "halfwit*",
        "hate you",
        "idiot*",
        "imbecil*",
        "jackass*",
        "loser",
        "losers",
        "lowlife*",
        "moron",
        "moronic",
        "morons",
        "nobody likes you",
        "scum",
        "shut up",
        "stupid*",
        "twat",
        "twats",
        "abschaum",
        "dummkopf*",
        "vollidiot*",
        "abruti*",
        "estupid*",
        "pendej*",
    ),
    3.0: (
        "brainless",
        "bullshit",
        "clown",
        "clowns",
        "crap",
        "creep",
        "disgusting",
        "dumb",
        "filth",
        "fool",
        "fools",
        "freak",
        "garbage",
        "jerk",
        "pathetic",
        "shit",
        "trash",
        "ugly",
        "vermin",
        "vile",
        "worthless",
        "scheiße",
        "merde",
        "mierda",
    ),
}

# Allowlist of harmless phrases. Term matches inside these phrases are ignored.
EXCEPTIONS = (
    "bastard file",
    "bastard sword",
    "circus clown*",
    "clown fish",
    "class clown",
    "rodeo clown*",
    "dumb luck",
    "dumb terminal*",
    "april fool*",
    "fool proof",
    "freak accident*",
    "freak storm*",
    "garbage bag*",
    "garbage can*",
    "garbage collect*",
    "garbage truck*",
    "idiot proof",
    "idiot savant*",
    "idiotyp*",
    "jerk chicken",
    "knee jerk",
    "loser bracket",
    "losers bracket",
    "not an idiot",
    "not stupid",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "scope creep",
    "feature creep",
    "keep it simple stupid",
    "no stupid questions",
    "take out the trash",
    "trash bag*",
    "trash bin*",
    "trash can",
    "trash cans",
    "trash collect*",
    "trash folder",
)
