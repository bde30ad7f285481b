"""SQL statements (DuckDB dialect) for the academic reports, over tables named students,
courses and grades. Each constant states what the report of the same name returns; the
tests compare the Spark reports with it."""

# Transcript stages shared by the statements below.
TRANSCRIPT_STAGES = """
WITH graded AS (
  SELECT g.student_id, g.course_id, c.credits, g.grade, c.program
  FROM grades g JOIN courses c ON g.course_id = c.course_id),
transcript AS (
  SELECT t.student_id, s.name, t.course_id, t.credits, t.grade, s.program
  FROM graded t JOIN students s ON t.student_id = s.student_id),
totals AS (
  SELECT student_id, name, program,
         sum(credits)::BIGINT AS total_credits,
         sum(grade::BIGINT * credits)::BIGINT AS total_points
  FROM transcript GROUP BY student_id, name, program),
averages AS (
  SELECT *, total_points::DOUBLE / nullif(total_credits, 0)::DOUBLE AS average FROM totals),
ranked AS (
  SELECT program, student_id, name, average,
         (rank() OVER (PARTITION BY program ORDER BY average DESC NULLS LAST))::INT AS rank
  FROM averages)
"""

STUDENTS_AS_READ = "SELECT student_id, name, program FROM students"
COURSES_AS_READ = "SELECT course_id, credits, program FROM courses"
GRADES_AS_READ = "SELECT student_id, course_id, grade FROM grades"

GRADES_WITH_COURSES = TRANSCRIPT_STAGES + "SELECT * FROM graded"
TRANSCRIPT = TRANSCRIPT_STAGES + "SELECT * FROM transcript"
GRADE_POINTS = TRANSCRIPT_STAGES + "SELECT *, grade::BIGINT * credits AS points FROM transcript"
STUDENT_TOTALS = TRANSCRIPT_STAGES + "SELECT * FROM totals"
WEIGHTED_AVERAGES = TRANSCRIPT_STAGES + "SELECT * FROM averages"
TOP_TWO_PER_PROGRAM = TRANSCRIPT_STAGES + "SELECT * FROM ranked WHERE rank <= 2"
RANK_ALL = TRANSCRIPT_STAGES + "SELECT * FROM ranked"

BEST_PER_PROGRAM = TRANSCRIPT_STAGES + """
SELECT program, average, student_id, name FROM averages
QUALIFY row_number() OVER (PARTITION BY program
                           ORDER BY average DESC NULLS LAST, student_id ASC NULLS FIRST,
                                    name ASC NULLS FIRST) = 1"""

LEADERBOARD_TOP_20 = TRANSCRIPT_STAGES + """
SELECT (row_number() OVER (ORDER BY average DESC NULLS LAST, student_id ASC NULLS FIRST,
                                    name ASC NULLS FIRST, program ASC NULLS FIRST))::INT AS pos,
       student_id, name, program, total_credits, total_points, average
FROM averages
ORDER BY pos LIMIT 20"""

AVERAGE_QUARTILE_POSITIONS = TRANSCRIPT_STAGES + """
SELECT program, pct::INT AS pct, student_id, name, average
FROM (SELECT *, row_number() OVER (PARTITION BY program
                                   ORDER BY average ASC NULLS FIRST, student_id ASC NULLS FIRST,
                                            name ASC NULLS FIRST) - 1 AS pos,
             count(*) OVER (PARTITION BY program) AS n
      FROM averages) a
JOIN (VALUES (25), (50), (75)) p(pct) ON a.pos = (p.pct * a.n) // 100"""

PROGRAM_SUMMARY = TRANSCRIPT_STAGES + """
SELECT program, count(*) AS groups, count(average) AS ranked, avg(average) AS mean_average,
       max(average) AS max_average, min(average) AS min_average
FROM averages GROUP BY program"""

GRADE_HISTOGRAM = TRANSCRIPT_STAGES + """
SELECT program, grade, count(*) AS attempts FROM transcript GROUP BY program, grade"""

CROSS_PROGRAM_CREDITS = TRANSCRIPT_STAGES + """
SELECT s.program,
       coalesce(sum(CASE WHEN g.program = s.program THEN g.credits END), 0)::BIGINT AS own_credits,
       coalesce(sum(CASE WHEN g.program = s.program THEN NULL ELSE g.credits END), 0)::BIGINT AS other_credits
FROM graded g JOIN students s ON g.student_id = s.student_id
GROUP BY s.program"""

UNMATCHED_GRADES = """
SELECT student_id, course_id, grade, reason FROM (
  SELECT g.*,
         CASE WHEN g.course_id IS NULL THEN 'null_course'
              WHEN NOT EXISTS (SELECT 1 FROM courses c WHERE c.course_id = g.course_id) THEN 'unknown_course'
              WHEN g.student_id IS NULL THEN 'null_student'
              WHEN NOT EXISTS (SELECT 1 FROM students s WHERE s.student_id = g.student_id) THEN 'unknown_student'
         END AS reason
  FROM grades g) WHERE reason IS NOT NULL"""

DUPLICATE_STUDENT_IDS = """
SELECT student_id, count(*) AS n_rows, count(DISTINCT program) AS n_programs,
       count(DISTINCT name) AS n_names
FROM students WHERE student_id IS NOT NULL
GROUP BY student_id HAVING count(*) >= 2"""

RETAKEN_COURSES = """
SELECT student_id, course_id, count(*) AS attempts, max(grade) AS max_grade, min(grade) AS min_grade
FROM grades WHERE student_id IS NOT NULL AND course_id IS NOT NULL
GROUP BY student_id, course_id HAVING count(*) >= 2"""

COURSE_GRADE_STATS = """
SELECT course_id, count(*) AS attempts, count(DISTINCT student_id) AS students,
       count(grade) AS graded, avg(grade)::DOUBLE AS mean_grade
FROM grades WHERE course_id IS NOT NULL GROUP BY course_id"""

PROGRAM_NAME_VARIANTS = r"""
WITH spellings AS (
  SELECT program, 1 AS s, 0 AS c FROM students WHERE program IS NOT NULL
  UNION ALL SELECT program, 0, 1 FROM courses WHERE program IS NOT NULL),
counted AS (
  SELECT program, sum(s)::BIGINT AS student_rows, sum(c)::BIGINT AS course_rows,
         lower(trim(regexp_replace(program, '\s+', ' ', 'g'))) AS norm
  FROM spellings GROUP BY program)
SELECT norm, program, student_rows, course_rows FROM counted
QUALIFY count(*) OVER (PARTITION BY norm) >= 2"""

AVERAGE_BANDS_OF_TEN = TRANSCRIPT_STAGES + """
SELECT program, (floor(average / 10) * 10)::INT AS band, count(*) AS groups
FROM averages GROUP BY program, (floor(average / 10) * 10)::INT"""

CROSS_LISTED_COURSES = """
SELECT course_id, count(*) AS n_rows, count(DISTINCT program) AS n_programs,
       count(DISTINCT credits) AS n_credit_values
FROM courses WHERE course_id IS NOT NULL
GROUP BY course_id HAVING count(*) >= 2"""

RANKING_CORRECTION = TRANSCRIPT_STAGES + """,
corrected AS (
  SELECT student_id, name, s.program, sum(grade::BIGINT * credits)::DOUBLE / nullif(sum(credits), 0) AS average
  FROM (SELECT DISTINCT * FROM grades)
  JOIN (SELECT course_id, max(credits) AS credits FROM courses GROUP BY course_id) USING (course_id)
  JOIN (SELECT DISTINCT * FROM students) s USING (student_id)
  GROUP BY student_id, name, s.program)
SELECT r.student_id, r.name, r.program, r.average AS published_average, c.average AS corrected_average,
       r.rank AS published_rank,
       (rank() OVER (PARTITION BY r.program ORDER BY c.average DESC NULLS LAST))::INT AS corrected_rank
FROM ranked r LEFT JOIN corrected c
  ON r.student_id = c.student_id AND r.name IS NOT DISTINCT FROM c.name AND r.program IS NOT DISTINCT FROM c.program"""

# Courses are placed by their number of students; a program's smallest ones are withheld up to the first place
# that covers every course of fewer than five students and has five students up to it.
GRADE_STATISTICS_OF_FIVE = TRANSCRIPT_STAGES + """,
marks AS (SELECT coalesce('=' || program, '') AS program_key, * FROM transcript WHERE grade IS NOT NULL),
cells AS (
  SELECT program_key, program, course_id, count(DISTINCT student_id) AS students, count(*) AS grades, avg(grade) AS mean_grade,
         row_number() OVER (PARTITION BY program_key ORDER BY count(DISTINCT student_id), course_id) AS place
  FROM marks GROUP BY program_key, program, course_id),
first_places AS (
  SELECT program_key, student_id, min(place) AS place
  FROM marks JOIN cells USING (program_key, course_id) GROUP BY program_key, student_id),
reached AS (
  SELECT c.program_key, c.place, count(*) AS together
  FROM cells c JOIN first_places f ON c.program_key = f.program_key AND f.place <= c.place GROUP BY c.program_key, c.place),
small AS (SELECT program_key, max(place) AS last FROM cells WHERE students < 5 GROUP BY program_key),
cuts AS (
  SELECT program_key, min(place) FILTER (WHERE place >= last AND together >= 5) AS cut
  FROM reached JOIN small USING (program_key) GROUP BY program_key),
released AS (
  SELECT program, course_id, students, grades, mean_grade,
         program_key NOT IN (SELECT program_key FROM small) OR coalesce(place > cut, false) AS shown
  FROM cells LEFT JOIN cuts USING (program_key)
  UNION ALL
  SELECT program, NULL, count(DISTINCT student_id), count(*), avg(grade), count(DISTINCT student_id) >= 5
  FROM marks GROUP BY program)
SELECT program, course_id, CASE WHEN shown THEN students END AS students, CASE WHEN shown THEN grades END AS grades,
       CASE WHEN shown THEN mean_grade END AS mean_grade
FROM released"""

COURSE_RECOMMENDATIONS = """
WITH taken AS (
  SELECT DISTINCT student_id, course_id FROM grades
  WHERE student_id IS NOT NULL AND course_id IN (SELECT course_id FROM courses WHERE course_id IS NOT NULL)),
popular AS (SELECT course_id, count(*) AS n FROM taken GROUP BY course_id),
close AS (
  SELECT a.course_id AS known, b.course_id AS other, count(*) / sqrt(any_value(p.n)::DOUBLE * any_value(q.n)) AS closeness
  FROM taken a JOIN taken b ON a.student_id = b.student_id AND a.course_id <> b.course_id
  JOIN popular p ON p.course_id = a.course_id JOIN popular q ON q.course_id = b.course_id
  GROUP BY a.course_id, b.course_id),
scores AS (
  SELECT student_id, other AS course_id, round(sum(closeness), 6) AS score
  FROM taken JOIN close ON taken.course_id = known GROUP BY student_id, other)
SELECT student_id, (row_number() OVER (PARTITION BY student_id ORDER BY score DESC, course_id))::INT AS pos, course_id, score
FROM scores ANTI JOIN taken USING (student_id, course_id)
WHERE score > 0
QUALIFY pos <= 5"""
