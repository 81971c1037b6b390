SELECT holiday FROM hol
