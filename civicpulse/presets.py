"""Phrase sets, label codes and cleaning patterns shared by the jobs.

The phrase sets are the defaults for the climate study; every operator takes
its phrases as an argument, so other topics only need other tuples.
"""

# Phrases that count as mentioning the topic (matched on lowercased text).
MENTION = ("climate change", "global warming", "changing climate", "climate crisis")

# Control wording cohort: the neutral ways of naming the topic (case-sensitive).
TOPIC = ("climate change", "global warming", "changing climate")

# Treatment wording cohort: wording that calls for action (case-sensitive).
ACTION = ("combat climate change", "climate action", "climate crisis")

# Every wording of the topic, neutral or calling for action.
WORDINGS = tuple(dict.fromkeys((*MENTION, *ACTION)))

# Stance answers: accepts the climate is changing -> 0, denies -> 1, other -> 420.
ACCEPT_ANSWERS = ("Yes", "Y")
DENY_ANSWERS = ("No", "N")
OTHER_LABEL = 420

# Not-available markers in the labelled file.
LABEL_NA = ("na", "N/A")
CONFIDENCE_NA = ("na",)

# Cleaning patterns (Java regular expressions), applied with regexp_replace.
# Bracketed tags such as [link]: innermost brackets only, one pass.
BRACKET_PATTERN = r"\[[^\]\[]*\]"
# Links, greedy from the first link start to the last dot-and-letters run.
URL_PATTERN = r"(?s) ?(?:(?:f|ht)tps?://|www).*\.[a-z]+"
# Retweet markers and handles: one of R, T, ? or @, word characters, one more character.
MENTION_PATTERN = r"(?s) ?[RT?@]\w+."
# Runs of ASCII punctuation, spaces and tabs.
PUNCT_PATTERN = r"[\p{Punct}\p{Blank}]+"

# Strict cleaning: real links, the word RT, and @handles only.
# A whole white-space-delimited token that starts like a link (any case).
STRICT_URL_PATTERN_TOKEN = r"(?i)(?<!\S)(?:https?://|ftps?://|www\.)\S*"
STRICT_RT_PATTERN = r"(?<!\S)RT(?!\S)"
STRICT_HANDLE_PATTERN = r"@[A-Za-z0-9_]*"

# Vocabulary pruning keeps terms in strictly more than (1 - sparsity) of documents.
SPARSITY = 0.99
MIN_TERM_LENGTH = 3

# Split fractions and seed for train / validation / test.
SPLIT_SEED = 345
TRAIN_FRACTION = 0.6
