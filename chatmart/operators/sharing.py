"""A copy of the chats without names, and the links that members share."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatmart.functions.text import WHITE_SPACE

#: A run without white space that contains an @. Matching starts at its first character only.
MENTION = rf"(?<!\P{{IsWhite_Space}})[^@\p{{IsWhite_Space}}]*+@\P{{IsWhite_Space}}*+"
PHONE = r"\+(?:[ -]?[0-9]){8,}"


def pseudonym(name: Column, key: str) -> Column:
    """HMAC-SHA256 of a name in hexadecimal digits; NULL for NULL.

    The key appears in query plans, so keep those where the key may be kept.
    """
    if not key:
        raise ValueError("pseudonyms need a secret key")
    secret = key.encode()
    secret = (hashlib.sha256(secret).digest() if len(secret) > 64 else secret).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(byte ^ pad for byte in secret)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(name, "UTF-8")), 256))), 256)


def mask_text(text: Column) -> Column:
    """Mentions and addresses become [member], phone numbers [phone]."""
    return F.regexp_replace(F.regexp_replace(text, MENTION, "[member]"), PHONE, "[phone]")


def shareable_chats(chats: DataFrame, key: str) -> DataFrame:
    """Every message of a member with a pseudonym for the sender and a masked text.

    The same name gets the same pseudonym wherever the same key is used. System notices name
    members and are left out; repeated rows are kept.
    """
    return chats.where("sender IS NOT NULL").select("timestamp", pseudonym(F.col("sender"), key).alias("member"), mask_text(F.col("message")).alias("message"))


def shared_links(chats: DataFrame) -> DataFrame:
    """Each link with its site, how often and by how many members it was shared, and when first.

    Punctuation around a link is not part of it. A popular link is counted per sender first,
    so it never gathers in one task.
    """
    words = chats.where(F.col("message").rlike(r"(?i)://|www\.")).select("timestamp", "sender", F.explode(F.split("message", f"{WHITE_SPACE}+")).alias("word"))
    words = words.where(F.col("word").rlike(r"(?i)https?://|www\."))
    link = F.regexp_replace("word", r"""^[(\[<"']+|[.,;:!?)\]>"']+\z""", "")
    links = words.select("timestamp", "sender", link.alias("link")).where(F.col("link").rlike(r"(?is)\A(?:https?://|www\.)."))
    per_sender = links.groupBy("link", "sender").agg(F.count("*").alias("n"), F.min("timestamp").alias("first"))
    site = F.lower(F.regexp_extract("link", r"(?i)\A(?:https?://)?([^/?#]*)", 1))
    return per_sender.groupBy("link").agg(
        F.sum("n").alias("n_shares"), F.count("sender").alias("n_senders"), F.min("first").alias("first_shared")
    ).select("link", site.alias("site"), "n_shares", "n_senders", "first_shared")
