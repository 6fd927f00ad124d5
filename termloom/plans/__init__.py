"""The release job: validate, merge the extension into the base, select and flatten."""
