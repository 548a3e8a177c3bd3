"""chatmart: a Spark-native warehouse for exported group chats.

Raw export text becomes a landing table of messages; a star schema of date,
hour and topic dimensions with message and word-count facts is built from it;
reports rank members and topics per day and find each member's part-of-day
habit on working days; declarative data-quality rules guard the tables.
Everything is expressed with DataFrame and Spark SQL operations so that the
work is planned by Catalyst and distributed by Spark.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
