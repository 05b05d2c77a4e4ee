"""Operations of a training-data pipeline over documents, vectors and web pages.

Each module holds one operator with its general interface; ``queries``
applies them to the tables of a folder.
"""
