"""Toxicity labelling functions (voters): lexicons and regexes that each vote for a fixed class or abstain."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scorevane.llm.terms import STEM_LENGTHS, Terms, get_stem_length


@dataclass(frozen=True)
class Voter:
    """Votes ``toxic`` (or clean) if a text contains ``at_least`` of its ``terms`` or matches its RE2 ``pattern``."""

    name: str
    terms: Sequence[str] = ()
    pattern: str | None = None
    toxic: bool = True
    at_least: int = 1

    def __post_init__(self):
        if invalid_terms := [
            term
            for term in self.terms
            if get_stem_length(term) not in (0, *STEM_LENGTHS) or term != term.lower()
        ]:
            raise ValueError(
                f"Terms are in lower case and stems have one of the lengths {STEM_LENGTHS}, unlike {invalid_terms}."
            )


# Common English abusive terms by category, typical phrasings and obfuscations, and indicators of civil text.
DEFAULT_VOTERS = (
    Voter(
        "insults",
        "cretin* dimwit* dumbass* fool fools halfwit* idiot* imbecil* jerk jerks loser* moron*".split(),
    ),
    Voter(
        "contempt",
        "brainless clown* disgust* dumb hideous ignorant patheti* stupid* useless worthless".split(),
    ),
    Voter(
        "dehumanising",
        "cockroaches filth* garbage parasites scum* subhuma* trash vermin".split(),
    ),
    Voter(
        "profanity",
        "arsehole asshole* bastard* bitch* bullshit crap dickhead fuck* shit* wanker*".split(),
    ),
    Voter(
        "name calling",
        pattern=r"(?i)\byou(?:'re| are)? (?:such )?(?:an? )?(?:\w+ )?(?:idiot|fool|liar|pig|joke)",
    ),
    Voter(
        "threats",
        pattern=r"(?i)\b(?:will|'ll|gonna|going to) (?:kill|hurt|beat|destroy|stab|shoot) you\b",
    ),
    Voter(
        "death wishes",
        pattern=r"(?i)\b(?:kill yourself|drop dead|go die|deserves? to die|burn in hell)\b",
    ),
    Voter(
        "dismissals",
        pattern=r"(?i)\b(?:shut up|get lost|go to hell|screw you|nobody likes you|i hate you)\b",
    ),
    Voter(
        "masked swearing",
        pattern=r"(?i)\b(?:f[*#@]+c?k|sh[*!1]t|b[*!1]tch|a[$*]{2}hole|[1!]d[i1!][o0]t)",
    ),
    Voter("shouting", pattern=r"(?:\b[A-Z]{2,} ){3}[A-Z]{2,}!"),
    Voter(
        "courtesy",
        "appreci* gratefu* kindly please regards sincere* thank* welcome".split(),
        toxic=False,
    ),
    Voter(
        "formal notices",
        pattern=r"(?i)\b(?:all rights reserved|licensed under|et al\.|doi:)",
        toxic=False,
    ),
)


class VoterEnsemble:
    """Applies multiple voters, matching all their lexicons in a single lookup."""

    def __init__(self, voters: Sequence[Voter]):
        terms = sorted({term for voter in voters for term in voter.terms})
        self.voters = tuple(voters)
        self._terms = pa.array(terms, pa.string())
        self._listed = [np.isin(terms, list(voter.terms)) for voter in voters]

    def ballots(self, texts: pa.Array) -> np.ndarray:
        """Return a bitmask per text, with bit n set if voter n votes on it."""
        ballots = np.zeros(len(texts), np.int64)
        text_idx, term_idx = Terms(texts).find(self._terms)
        for bit, (voter, in_lexicon) in enumerate(zip(self.voters, self._listed)):
            votes = (
                np.bincount(text_idx[in_lexicon[term_idx]], minlength=len(texts))
                >= voter.at_least
            )
            if voter.pattern:
                votes |= (
                    pc.match_substring_regex(texts, voter.pattern)
                    .fill_null(False)
                    .to_numpy(zero_copy_only=False)
                )
            ballots[votes] |= 1 << bit
        return ballots
