"""Heuristic labelling functions that vote on whether a text is toxic. Each may be noisy."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Voter:
    """Flags texts that contain any of ``words`` (case-insensitive) or match the RE2 ``pattern``."""

    name: str
    words: str = ""
    pattern: str | None = None


# Common English abuse, by category. Other languages are covered by lexicons mined from labels.
ENGLISH_VOTERS = (
    Voter(
        "name_calling",
        "clown cretin dimwit dumbass fool idiot idiots imbecile jerk loser losers moron morons",
    ),
    Voter(
        "belittling",
        "brainless dumb idiotic incompetent pathetic stupid useless worthless",
    ),
    Voter(
        "disgust", "disgusting filthy hideous repulsive revolting sickening ugly vile"
    ),
    Voter(
        "dehumanising",
        "cockroaches filth garbage parasites scum scumbag subhuman trash vermin",
    ),
    Voter("profanity", "asshole bastard bitch bullshit crap fuck fucking shit"),
    Voter(
        "masked_profanity",
        pattern=r"(?i)\b(f[*#@]+c?k|sh[*#!1]+t|b[*#!1]+tch|a[$*]{2}hole)",
    ),
    Voter(
        "threat",
        pattern=r"(?i)\b(kill|hurt|beat|shoot|strangle|destroy) (you|yourself)\b",
    ),
    Voter(
        "dismissal",
        pattern=r"(?i)\b(shut up|get lost|drop dead|go to hell|nobody likes you)\b",
    ),
    Voter(
        "personal_attack", pattern=r"(?i)\byou('re| are) (such|just|nothing but) an? "
    ),
    Voter("shouting", pattern=r"[A-Z]{3,} [A-Z]{3,}!|[!?]{3}"),
)
