"""Sentiment subjects and their positive and negative tags."""

from dataclasses import dataclass

SUBJECTS = ("dem", "gop", "djt")

# Manual ratings of a comment's stance toward a subject: negative, neutral or positive.
STANCES = (-1, 0, 1)

# A comment is flagged when its probability is strictly above the threshold of the tag's polarity.
THRESHOLDS = {"P": 0.2, "N": 0.25}


@dataclass(frozen=True)
class Tag:
    """A binary classification target, such as whether a comment is negative about a subject."""

    subject: str
    polarity: str

    @property
    def name(self) -> str:
        return self.subject + self.polarity

    @property
    def threshold(self) -> float:
        return THRESHOLDS[self.polarity]

    @property
    def stance(self) -> int:
        """The manual rating that makes a comment an example of this tag."""
        return 1 if self.polarity == "P" else -1

    @property
    def label(self) -> str:
        """Name of the 0/1 column that holds the manual label."""
        return self.name.lower()

    @property
    def flag(self) -> str:
        """Name of the 0.0/1.0 column that holds the model's prediction."""
        return self.column("pred")

    def column(self, kind: str) -> str:
        """Return the column name for `kind`: `demp_count`, `demp_share`, or `demp` for labels."""
        return self.label if kind == "label" else f"{self.label}_{kind}"


TAGS = tuple(Tag(subject, polarity) for subject in SUBJECTS for polarity in "PN")


def tag_columns(kind: str) -> list[str]:
    """Return the six column names for `kind`, in tag order."""
    return [tag.column(kind) for tag in TAGS]


def polar_tags(subject: str) -> tuple[Tag, Tag]:
    """Return the positive and negative tags for a subject."""
    return Tag(subject, "P"), Tag(subject, "N")


def rating_column(subject: str) -> str:
    """Return the name of the string column that holds a subject's -1/0/1 manual rating."""
    return f"label{subject}"
