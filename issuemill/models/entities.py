"""The four kinds of record, and where each column lies in their payloads."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column

from issuemill.functions import payload


@dataclass(frozen=True)
class Field:
    """A payload value: its dotted ``path``, the ``shape`` it is extracted in, and how that becomes a column."""

    path: str
    convert: Callable[[Column], Column] | None = None
    shape: str = "string"


def identifier(path: str) -> Field:
    return Field(path, payload.to_id)


def number(path: str) -> Field:
    return Field(path, payload.to_number)


def integer(path: str) -> Field:
    return Field(path, payload.to_integer)


def flag(path: str) -> Field:
    return Field(path, payload.to_flag)


def time(path: str) -> Field:
    return Field(path, payload.to_time)


@dataclass(frozen=True, eq=False)
class Entity:
    """``published`` are the columns of the silver view, the id first. ``internal`` ones are read on request only.

    ``added`` are those that the entity's fact has gained in one warehouse.
    """

    name: str
    published: Mapping[str, Field]
    internal: Mapping[str, Field] = field(default_factory=dict)
    added: Mapping[str, Field] = field(default_factory=dict)

    @property
    def key(self) -> str:
        return next(iter(self.published))

    @property
    def fields(self) -> Mapping[str, Field]:
        return {**self.published, **self.internal, **self.added}


_AUTHOR = {
    "username": Field("user.login"),
    "user_type": Field("user.type"),
    "site_admin": flag("user.site_admin"),
}

ISSUES = Entity(
    "issues",
    published={
        "issue_id": identifier("id"),
        "issue_number": integer("number"),
        "issue_url": Field("url"),
        "user_id": identifier("user.id"),
        "milestone_id": identifier("milestone.id"),
        "state": Field("state"),
        "title": Field("title"),
        "body": Field("body"),
        "comments": integer("comments"),
        "locked": flag("locked"),
        "created_at": time("created_at"),
        "updated_at": time("updated_at"),
        "closed_at": time("closed_at"),
    },
    internal={
        **_AUTHOR,
        "author_association": Field("author_association"),
        "label_ids": Field("labels", payload.element_ids, "array<string>"),
        "is_pull_request": Field(
            "pull_request", lambda details: details.isNotNull(), "struct<url string>"
        ),
    },
)

COMMENTS = Entity(
    "comments",
    published={
        "comment_id": identifier("id"),
        "issue_url": Field("issue_url"),
        "user_id": identifier("user.id"),
        "author_association": Field("author_association"),
        "body": Field("body"),
        "created_at": time("created_at"),
        "updated_at": time("updated_at"),
    },
    internal=_AUTHOR,
)

LABELS = Entity(
    "labels",
    published={
        "label_id": identifier("id"),
        "name": Field("name"),
        "color": Field("color"),
        "description": Field("description"),
        "created_at": time("created_at"),
        "is_default": flag("default"),
    },
    internal={"updated_at": time("updated_at")},
)

MILESTONES = Entity(
    "milestones",
    published={
        "milestone_id": identifier("id"),
        "number": integer("number"),
        "title": Field("title"),
        "description": Field("description"),
        "state": Field("state"),
        "due_on": time("due_on"),
        "created_at": time("created_at"),
        "updated_at": time("updated_at"),
        "closed_at": time("closed_at"),
    },
)

ENTITIES = (ISSUES, COMMENTS, LABELS, MILESTONES)
