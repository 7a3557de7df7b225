-- uses: held_lines
SELECT idn, record FROM held_lines
